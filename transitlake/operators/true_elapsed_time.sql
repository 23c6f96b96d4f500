-- Minutes from a valid departure to the unrepaired arrival, modulo one day (DuckDB).
WITH parts AS (
    SELECT feed, batch, DepartureTime, ArrivalTime,
           split_part(DepartureTime, ':', 1) AS dh_text, split_part(DepartureTime, ':', 2) AS dm_text,
           split_part(ArrivalTime, ':', 1) AS ah_text, split_part(ArrivalTime, ':', 2) AS am_text
    FROM trip_rows
),
clocks AS (
    SELECT *,
           CASE WHEN regexp_full_match(dh_text, '[0-9]+') AND regexp_full_match(dm_text, '[0-9]+')
                THEN TRY_CAST(dh_text AS BIGINT) * 60 + TRY_CAST(dm_text AS BIGINT) END AS departure,
           CASE WHEN regexp_full_match(dh_text, '[0-9]+') AND regexp_full_match(dm_text, '[0-9]+')
                THEN TRY_CAST(dh_text AS BIGINT) BETWEEN 0 AND 23
                     AND TRY_CAST(dm_text AS BIGINT) BETWEEN 0 AND 59 END AS departure_ok,
           CASE WHEN regexp_full_match(ah_text, '[0-9]+') AND regexp_full_match(am_text, '[0-9]+')
                THEN TRY_CAST(ah_text AS BIGINT) * 60 + TRY_CAST(am_text AS BIGINT) END AS arrival
    FROM parts
)
SELECT feed, batch, DepartureTime, ArrivalTime,
       CASE WHEN departure_ok THEN ((arrival - departure) % 1440 + 1440) % 1440 END AS elapsed_minutes
FROM clocks
