-- Mean delay of distinct trips on bad-weather days against other days per (feed, clean mode) (DuckDB).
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
bad_days AS (
    SELECT DISTINCT feed, alert_day FROM weather_alerts WHERE level IN ('orange', 'red')
),
flagged AS (
    SELECT t.*, b.alert_day IS NOT NULL AS bad
    FROM typed t LEFT JOIN bad_days b ON b.feed = t.feed AND b.alert_day = t.day
    WHERE t.day IS NOT NULL AND t.delay IS NOT NULL
)
SELECT feed, mode, count(*) FILTER (WHERE bad) AS bad_trips, count(*) FILTER (WHERE NOT bad) AS normal_trips,
       avg(delay) FILTER (WHERE bad) AS bad_avg_delay, avg(delay) FILTER (WHERE NOT bad) AS normal_avg_delay,
       avg(delay) FILTER (WHERE bad) - avg(delay) FILTER (WHERE NOT bad) AS extra_delay
FROM flagged
GROUP BY feed, mode
