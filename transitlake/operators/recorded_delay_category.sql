-- Delay category of every line from its recorded Delay (DuckDB).
WITH typed AS (
    SELECT feed, batch,
           CASE WHEN regexp_full_match(regexp_replace(trim(Delay), '\.[0-9]+$', ''), '-?[0-9]+')
                THEN TRY_CAST(regexp_replace(trim(Delay), '\.[0-9]+$', '') AS INTEGER) END AS Delay
    FROM trip_rows
)
SELECT feed, batch, Delay,
       CASE WHEN Delay < 1 THEN 'Pas de Retard' WHEN Delay <= 10 THEN 'Retard Court'
            WHEN Delay <= 20 THEN 'Retard Moyen' WHEN Delay > 20 THEN 'Long Retard' END AS DelayCategory
FROM typed
