-- Per (feed, batch, valid departure hour): lines, mean passengers and the peak label of that mean (DuckDB).
WITH parts AS (
    SELECT feed, batch,
           split_part(DepartureTime, ':', 1) AS dh_text, split_part(DepartureTime, ':', 2) AS dm_text,
           regexp_replace(trim(Passengers), '\.[0-9]+$', '') AS p
    FROM trip_rows
),
typed AS (
    SELECT feed, batch,
           CASE WHEN regexp_full_match(dh_text, '[0-9]+') AND regexp_full_match(dm_text, '[0-9]+')
                     AND TRY_CAST(dh_text AS BIGINT) BETWEEN 0 AND 23
                     AND TRY_CAST(dm_text AS BIGINT) BETWEEN 0 AND 59
                THEN TRY_CAST(dh_text AS INTEGER) END AS hour,
           CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS passengers
    FROM parts
)
SELECT feed, batch, hour, count(*) AS trips, avg(passengers) AS avg_passengers,
       CASE WHEN avg(passengers) >= 50 THEN 'Heure de pointe'
            WHEN avg(passengers) < 50 THEN 'Heure hors pointe' END AS PeakHours
FROM typed
WHERE hour IS NOT NULL
GROUP BY feed, batch, hour
