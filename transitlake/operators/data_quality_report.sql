-- Per (feed, batch): lines, valid lines, failures per field and repeated lines (DuckDB).
WITH parts AS (
    SELECT *, string_split(trim(Date), '-') AS d,
           regexp_replace(trim(Passengers), '\.[0-9]+$', '') AS p,
           regexp_replace(trim(Delay), '\.[0-9]+$', '') AS l,
           split_part(DepartureTime, ':', 1) AS dh_text, split_part(DepartureTime, ':', 2) AS dm_text,
           split_part(ArrivalTime, ':', 1) AS ah_text, split_part(ArrivalTime, ':', 2) AS am_text
    FROM trip_rows
),
typed AS (
    SELECT feed, batch, Route, TransportType, DepartureTime, ArrivalTime, DepartureStation, ArrivalStation,
           CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(d[1] || '-' || lpad(d[2], 2, '0') || '-' || lpad(d[3], 2, '0') AS DATE)
           END AS Date,
           CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS Passengers,
           CASE WHEN regexp_full_match(l, '-?[0-9]+') THEN TRY_CAST(l AS INTEGER) END AS Delay,
           CASE WHEN regexp_full_match(dh_text, '[0-9]+') AND regexp_full_match(dm_text, '[0-9]+')
                THEN TRY_CAST(dh_text AS BIGINT) END AS dh,
           CASE WHEN regexp_full_match(dh_text, '[0-9]+') AND regexp_full_match(dm_text, '[0-9]+')
                THEN TRY_CAST(dm_text AS BIGINT) END AS dm,
           CASE WHEN regexp_full_match(ah_text, '[0-9]+') AND regexp_full_match(am_text, '[0-9]+')
                THEN TRY_CAST(ah_text AS BIGINT) END AS ah,
           CASE WHEN regexp_full_match(ah_text, '[0-9]+') AND regexp_full_match(am_text, '[0-9]+')
                THEN TRY_CAST(am_text AS BIGINT) END AS am
    FROM parts
),
checked AS (
    SELECT feed, batch, Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers,
           DepartureStation, ArrivalStation, Delay,
           list_filter([CASE WHEN Date IS NULL THEN 'Date' END,
                        CASE WHEN TransportType IS NULL THEN 'TransportType' END,
                        CASE WHEN Route IS NULL THEN 'Route' END,
                        CASE WHEN NOT coalesce(dh BETWEEN 0 AND 23 AND dm BETWEEN 0 AND 59, false)
                             THEN 'DepartureTime' END,
                        CASE WHEN ah IS NULL THEN 'ArrivalTime' END,
                        CASE WHEN Passengers IS NULL THEN 'Passengers' END,
                        CASE WHEN Delay IS NULL THEN 'Delay' END], lambda x: x IS NOT NULL) AS errors
    FROM typed
)
,
distinct_lines AS (
    SELECT feed, batch, count(*) AS n
    FROM (SELECT DISTINCT feed, batch, Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers,
                          DepartureStation, ArrivalStation, Delay FROM trip_rows)
    GROUP BY feed, batch
)
SELECT c.feed, c.batch, count(*) AS lines,
       count(*) FILTER (WHERE len(errors) = 0) AS valid_lines,
       count(*) FILTER (WHERE list_contains(errors, 'Date')) AS bad_date,
       count(*) FILTER (WHERE list_contains(errors, 'TransportType')) AS bad_mode,
       count(*) FILTER (WHERE list_contains(errors, 'Route')) AS bad_route,
       count(*) FILTER (WHERE list_contains(errors, 'DepartureTime')) AS bad_departure,
       count(*) FILTER (WHERE list_contains(errors, 'ArrivalTime')) AS bad_arrival,
       count(*) FILTER (WHERE list_contains(errors, 'Passengers')) AS bad_passengers,
       count(*) FILTER (WHERE list_contains(errors, 'Delay')) AS bad_delay,
       count(*) - any_value(d.n) AS repeated_lines
FROM checked c
JOIN distinct_lines d ON d.feed IS NOT DISTINCT FROM c.feed AND d.batch IS NOT DISTINCT FROM c.batch
GROUP BY c.feed, c.batch
