-- Mean recorded delay per (feed, batch, exact Route) (DuckDB).
WITH parts AS (
    SELECT feed, batch, Route,
           regexp_replace(trim(Passengers), '\.[0-9]+$', '') AS p,
           regexp_replace(trim(Delay), '\.[0-9]+$', '') AS l
    FROM trip_rows
),
typed AS (
    SELECT feed, batch, Route,
           CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS passengers,
           CASE WHEN regexp_full_match(l, '-?[0-9]+') THEN TRY_CAST(l AS INTEGER) END AS delay
    FROM parts
)
SELECT feed, batch, Route, avg(delay) AS AverageDelay
FROM typed
WHERE Route IS NOT NULL
GROUP BY feed, batch, Route
