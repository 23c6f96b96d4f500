-- Month-over-month change of each clean route's mean delay over distinct trips (DuckDB).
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
),
monthly AS (
    SELECT feed, route, date_trunc('month', day) AS month_start, count(*) AS trips,
           avg(delay) AS avg_delay
    FROM typed
    WHERE route IS NOT NULL AND day IS NOT NULL AND delay IS NOT NULL
    GROUP BY ALL
)
SELECT c.feed, c.route, strftime(c.month_start, '%Y-%m') AS month, c.trips, c.avg_delay,
       p.avg_delay AS prev_avg_delay, c.avg_delay - p.avg_delay AS change
FROM monthly c
LEFT JOIN monthly p
  ON p.feed = c.feed AND p.route = c.route AND p.month_start = c.month_start - INTERVAL 1 MONTH
