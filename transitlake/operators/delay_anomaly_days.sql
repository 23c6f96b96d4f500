-- Route-days whose mean delay is more than three population deviations above the route's mean (DuckDB).
WITH daily AS (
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
SELECT feed, route, day, count(*) AS trips, avg(delay) AS avg_delay, max(delay) AS max_delay,
       sum(passengers) AS passengers
FROM typed
WHERE route IS NOT NULL AND day IS NOT NULL
GROUP BY feed, route, day
),
stats AS (
    SELECT feed, route, avg(avg_delay) AS mean_delay, stddev_pop(avg_delay) AS std_delay
    FROM daily WHERE avg_delay IS NOT NULL GROUP BY feed, route
)
SELECT d.feed, d.route, d.day, d.avg_delay, s.mean_delay, s.std_delay,
       (d.avg_delay - s.mean_delay) / s.std_delay AS z
FROM daily d JOIN stats s ON s.feed = d.feed AND s.route = d.route
WHERE d.avg_delay IS NOT NULL AND s.std_delay > 0 AND d.avg_delay > s.mean_delay + 3 * s.std_delay
