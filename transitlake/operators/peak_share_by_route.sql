-- Per (feed, batch, exact Route): lines, peak-labelled lines and their share of labelled lines (DuckDB).
WITH typed AS (
    SELECT feed, batch, Route,
           CASE WHEN regexp_full_match(regexp_replace(trim(Passengers), '\.[0-9]+$', ''), '-?[0-9]+')
                THEN TRY_CAST(regexp_replace(trim(Passengers), '\.[0-9]+$', '') AS INTEGER) END AS passengers
    FROM trip_rows
)
SELECT feed, batch, Route, count(*) AS lines,
       count(*) FILTER (WHERE passengers >= 50) AS peak_lines,
       CASE WHEN count(passengers) > 0
            THEN count(*) FILTER (WHERE passengers >= 50) / count(passengers) END AS peak_share
FROM typed
WHERE Route IS NOT NULL
GROUP BY feed, batch, Route
