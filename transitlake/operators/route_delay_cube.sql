-- Delay and passengers of distinct trips over every subset of feed, mode, route and month (DuckDB).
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
           nullif(lower(regexp_replace(TransportType, '^\s+|\s+$', '', 'g')), '') AS mode,
           nullif(lower(regexp_replace(Route, '^\s+|\s+$', '', 'g')), '') AS route,
           nullif(lower(regexp_replace(DepartureStation, '^\s+|\s+$', '', 'g')), '') AS from_station,
           nullif(lower(regexp_replace(ArrivalStation, '^\s+|\s+$', '', 'g')), '') AS to_station
    FROM parts
)
SELECT concat_ws(',', CASE WHEN grouping(feed) = 0 THEN 'feed' END, CASE WHEN grouping(mode) = 0 THEN 'mode' END,
                 CASE WHEN grouping(route) = 0 THEN 'route' END, CASE WHEN grouping(month) = 0 THEN 'month' END)
           AS grouped_by,
       feed, mode, route, month, count(*) AS trips, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS passengers,
       CAST(coalesce(sum(delay), 0) AS BIGINT) AS total_delay, avg(delay) AS avg_delay
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM typed)
GROUP BY CUBE (feed, mode, route, month)
