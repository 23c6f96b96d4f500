-- Trips, mean passengers and peak share per (feed, clean mode, departure hour) over distinct trips (DuckDB).
WITH trips AS (
    SELECT feed, Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers,
           DepartureStation, ArrivalStation, Delay, min(batch) AS first_batch, count(*) AS lines
    FROM trip_rows
    GROUP BY ALL
),
parts AS (
    SELECT *, string_split(trim(Date), '-') AS d,
           regexp_replace(trim(Passengers), '\.[0-9]+$', '') AS p,
           regexp_replace(trim(Delay), '\.[0-9]+$', '') AS l
    FROM trips
),
typed AS (
    SELECT feed,
           CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(d[1] || '-' || lpad(d[2], 2, '0') || '-' || lpad(d[3], 2, '0') AS DATE)
           END AS day,
           CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS passengers,
           CASE WHEN regexp_full_match(l, '-?[0-9]+') THEN TRY_CAST(l AS INTEGER) END AS delay,
           CASE WHEN regexp_full_match(split_part(DepartureTime, ':', 1), '[0-9]+')
                     AND regexp_full_match(split_part(DepartureTime, ':', 2), '[0-9]+')
                     AND TRY_CAST(split_part(DepartureTime, ':', 1) AS BIGINT) BETWEEN 0 AND 23
                     AND TRY_CAST(split_part(DepartureTime, ':', 2) AS BIGINT) BETWEEN 0 AND 59
                THEN TRY_CAST(split_part(DepartureTime, ':', 1) AS INTEGER) END AS hour,
           nullif(lower(regexp_replace(TransportType, '^\s+|\s+$', '', 'g')), '') AS mode,
           nullif(lower(regexp_replace(Route, '^\s+|\s+$', '', 'g')), '') AS route,
           nullif(lower(regexp_replace(DepartureStation, '^\s+|\s+$', '', 'g')), '') AS from_station,
           nullif(lower(regexp_replace(ArrivalStation, '^\s+|\s+$', '', 'g')), '') AS to_station
    FROM parts
)
SELECT feed, mode, hour, count(*) AS trips, avg(passengers) AS avg_passengers,
       CASE WHEN count(passengers) > 0
            THEN count(*) FILTER (WHERE passengers >= 50) / count(passengers) END AS peak_share
FROM typed
WHERE hour IS NOT NULL
GROUP BY ALL
