-- One summary row per feed: batches, lines, distinct trips, date range, routes, stations (DuckDB).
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
lines AS (
    SELECT feed, count(DISTINCT batch) AS batches, count(*) AS lines FROM trip_rows GROUP BY feed
),
per_trip AS (
    SELECT feed, count(*) AS trips, min(day) AS first_date, max(day) AS last_date,
           count(DISTINCT route) AS routes
    FROM typed GROUP BY feed
),
stations AS (
    SELECT feed, count(DISTINCT s) AS stations
    FROM (SELECT feed, from_station AS s FROM typed UNION ALL SELECT feed, to_station FROM typed)
    GROUP BY feed
)
SELECT l.feed, batches, lines, trips, first_date, last_date, routes, stations
FROM lines l JOIN per_trip USING (feed) JOIN stations USING (feed)
