-- Lines per (feed, batch, delay category of the journey time's minute part), null its own category (DuckDB).
WITH parts AS (
    SELECT feed, batch,
           split_part(DepartureTime, ':', 1) AS dh_text, split_part(DepartureTime, ':', 2) AS dm_text,
           split_part(ArrivalTime, ':', 1) AS ah_text, split_part(ArrivalTime, ':', 2) AS am_text
    FROM trip_rows
),
typed AS (
    SELECT feed, batch,
           CASE WHEN regexp_full_match(dh_text, '[0-9]+') AND regexp_full_match(dm_text, '[0-9]+')
                THEN TRY_CAST(dh_text AS BIGINT) END AS dh,
           CASE WHEN regexp_full_match(dh_text, '[0-9]+') AND regexp_full_match(dm_text, '[0-9]+')
                THEN TRY_CAST(dm_text AS BIGINT) END AS dm,
           CASE WHEN regexp_full_match(ah_text, '[0-9]+') AND regexp_full_match(am_text, '[0-9]+')
                THEN TRY_CAST(ah_text AS BIGINT) END AS ah,
           CASE WHEN regexp_full_match(ah_text, '[0-9]+') AND regexp_full_match(am_text, '[0-9]+')
                THEN TRY_CAST(am_text AS BIGINT) END AS am
    FROM parts
),
repaired AS (
    SELECT feed, batch,
           CASE WHEN am > 59 THEN (CASE WHEN ah + 1 > 23 THEN 0 ELSE ah + 1 END)
                ELSE (CASE WHEN ah > 23 THEN 0 ELSE ah END) END AS rh,
           CASE WHEN am > 59 THEN 0 ELSE am END AS rm,
           CASE WHEN dh BETWEEN 0 AND 23 AND dm BETWEEN 0 AND 59 THEN dh * 60 + dm END AS departure
    FROM typed
),
journey AS (
    SELECT feed, batch, ((rh * 60 + rm - departure) % 1440 + 1440) % 1440 % 60 AS minute
    FROM repaired
)
SELECT feed, batch,
       CASE WHEN minute < 1 THEN 'Pas de Retard' WHEN minute <= 10 THEN 'Retard Court'
            WHEN minute <= 20 THEN 'Retard Moyen' WHEN minute > 20 THEN 'Long Retard' END AS CategoryLate,
       count(*) AS lines
FROM journey
GROUP BY ALL
