-- Year, month and day of month of every line's typed date (DuckDB).
WITH parts AS (
    SELECT *, string_split(trim(Date), '-') AS d,
           regexp_replace(trim(Passengers), '\.[0-9]+$', '') AS p,
           regexp_replace(trim(Delay), '\.[0-9]+$', '') AS l,
           split_part(DepartureTime, ':', 1) AS dh_text, split_part(DepartureTime, ':', 2) AS dm_text,
           split_part(ArrivalTime, ':', 1) AS ah_text, split_part(ArrivalTime, ':', 2) AS am_text
    FROM trip_rows
),
typed AS (
    SELECT feed, batch, Route, TransportType, DepartureTime, DepartureStation, ArrivalStation,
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
carried AS (
    SELECT *, CASE WHEN am > 59 THEN ah + 1 ELSE ah END AS h1, CASE WHEN am > 59 THEN 0 ELSE am END AS rm,
           CASE WHEN dh BETWEEN 0 AND 23 AND dm BETWEEN 0 AND 59 THEN dh * 60 + dm END AS departure
    FROM typed
),
journey AS (
    SELECT *, CASE WHEN h1 > 23 THEN 0 ELSE h1 END AS rh,
           (((CASE WHEN h1 > 23 THEN 0 ELSE h1 END) * 60 + rm - departure) % 1440 + 1440) % 1440 AS minutes
    FROM carried
)

SELECT feed, batch, Date, year(Date) AS Year, month(Date) AS Month, day(Date) AS Day
FROM typed
