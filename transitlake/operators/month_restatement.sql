-- Monthly trips and mean delay as known after each batch (DuckDB).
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
known AS (
    SELECT feed, strftime(day, '%Y-%m') AS month, first_batch AS batch, count(*) AS new_trips, sum(delay) AS delay, count(delay) AS n
    FROM typed WHERE day IS NOT NULL
    GROUP BY ALL
),
stated AS (
    SELECT a.feed, a.month, a.batch, a.new_trips, sum(b.new_trips) AS trips, sum(b.delay) / nullif(sum(b.n), 0) AS avg_delay
    FROM known a JOIN known b ON b.feed = a.feed AND b.month = a.month AND b.batch <= a.batch
    GROUP BY ALL
)
SELECT *, avg_delay - lag(avg_delay) OVER (PARTITION BY feed, month ORDER BY batch) AS change
FROM stated
