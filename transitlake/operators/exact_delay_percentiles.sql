-- Nearest-rank median, 90th and 99th percentile of recorded delay per (feed, clean route) over distinct trips (DuckDB).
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
ranked AS (
    SELECT feed, route, delay, row_number() OVER (PARTITION BY feed, route ORDER BY delay) AS pos,
           count(*) OVER (PARTITION BY feed, route) AS n
    FROM typed WHERE route IS NOT NULL AND delay IS NOT NULL
)
SELECT feed, route, any_value(n) AS n,
       max(delay) FILTER (WHERE pos = ceil(0.5 * n)) AS p50,
       max(delay) FILTER (WHERE pos = ceil(0.9 * n)) AS p90,
       max(delay) FILTER (WHERE pos = ceil(0.99 * n)) AS p99
FROM ranked
GROUP BY feed, route
