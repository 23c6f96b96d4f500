-- Runs of trips over 20 minutes late that leave at most an hour apart (DuckDB).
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
    SELECT feed, first_batch, lines,
           CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(d[1] || '-' || lpad(d[2], 2, '0') || '-' || lpad(d[3], 2, '0') AS DATE)
           END AS day,
           CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS passengers,
           CASE WHEN regexp_full_match(l, '-?[0-9]+') THEN TRY_CAST(l AS INTEGER) END AS delay,
           CASE WHEN regexp_full_match(split_part(DepartureTime, ':', 1), '[0-9]+')
                     AND regexp_full_match(split_part(DepartureTime, ':', 2), '[0-9]+')
                     AND TRY_CAST(split_part(DepartureTime, ':', 1) AS BIGINT) BETWEEN 0 AND 23
                     AND TRY_CAST(split_part(DepartureTime, ':', 2) AS BIGINT) BETWEEN 0 AND 59
                THEN 60 * TRY_CAST(split_part(DepartureTime, ':', 1) AS INTEGER)
                     + TRY_CAST(split_part(DepartureTime, ':', 2) AS INTEGER) END AS minute,
           CASE WHEN regexp_full_match(split_part(ArrivalTime, ':', 1), '[0-9]+')
                     AND regexp_full_match(split_part(ArrivalTime, ':', 2), '[0-9]+')
                THEN 60 * TRY_CAST(split_part(ArrivalTime, ':', 1) AS BIGINT)
                     + TRY_CAST(split_part(ArrivalTime, ':', 2) AS BIGINT) END AS arrival,
           nullif(lower(regexp_replace(TransportType, '^\s+|\s+$', '', 'g')), '') AS mode,
           nullif(lower(regexp_replace(Route, '^\s+|\s+$', '', 'g')), '') AS route,
           nullif(lower(regexp_replace(DepartureStation, '^\s+|\s+$', '', 'g')), '') AS from_station,
           nullif(lower(regexp_replace(ArrivalStation, '^\s+|\s+$', '', 'g')), '') AS to_station
    FROM parts
),
journeys AS (
    SELECT *, date_diff('day', DATE '1970-01-01', day) * 1440 + minute AS leaves,
           leaves + ((arrival - minute) % 1440 + 1440) % 1440 AS arrives
    FROM typed
),
late AS (
    SELECT *, leaves - lag(leaves) OVER (PARTITION BY feed ORDER BY leaves) AS gap
    FROM journeys WHERE delay > 20 AND leaves IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 60) OVER (PARTITION BY feed ORDER BY leaves ROWS UNBOUNDED PRECEDING) AS episode
    FROM late
)
SELECT feed, TIMESTAMP '1970-01-01' + to_minutes(min(leaves)) AS started_at, TIMESTAMP '1970-01-01' + to_minutes(max(leaves)) AS ended_at,
       count(*) AS trips, count(DISTINCT route) AS routes, coalesce(sum(passengers), 0) AS passengers, max(delay) AS max_delay
FROM numbered
GROUP BY feed, episode
