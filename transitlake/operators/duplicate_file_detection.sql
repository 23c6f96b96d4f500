-- Batches holding exactly the same lines, repeats included, as a smaller-named batch of their feed (DuckDB).
WITH per_line AS (
    SELECT feed, batch,
           CASE WHEN Date IS NULL THEN 'N' ELSE 'S' || length(Date) || ':' || Date END
           || CASE WHEN TransportType IS NULL THEN 'N' ELSE 'S' || length(TransportType) || ':' || TransportType END
           || CASE WHEN Route IS NULL THEN 'N' ELSE 'S' || length(Route) || ':' || Route END
           || CASE WHEN DepartureTime IS NULL THEN 'N' ELSE 'S' || length(DepartureTime) || ':' || DepartureTime END
           || CASE WHEN ArrivalTime IS NULL THEN 'N' ELSE 'S' || length(ArrivalTime) || ':' || ArrivalTime END
           || CASE WHEN Passengers IS NULL THEN 'N' ELSE 'S' || length(Passengers) || ':' || Passengers END
           || CASE WHEN DepartureStation IS NULL THEN 'N' ELSE 'S' || length(DepartureStation) || ':' || DepartureStation END
           || CASE WHEN ArrivalStation IS NULL THEN 'N' ELSE 'S' || length(ArrivalStation) || ':' || ArrivalStation END
           || CASE WHEN Delay IS NULL THEN 'N' ELSE 'S' || length(Delay) || ':' || Delay END AS line,
           count(*) AS n
    FROM trip_rows
    GROUP BY ALL
),
batches AS (
    SELECT feed, batch, string_agg(length(line) || ':' || line || '#' || n, '|' ORDER BY line, n) AS signature,
           sum(n) AS lines
    FROM per_line
    GROUP BY feed, batch
),
firsts AS (
    SELECT feed, signature, min(batch COLLATE C) AS duplicate_of FROM batches GROUP BY feed, signature
)
SELECT b.feed, b.batch, f.duplicate_of, CAST(b.lines AS BIGINT) AS lines
FROM batches b
JOIN firsts f ON f.feed = b.feed AND f.signature = b.signature
WHERE b.batch <> f.duplicate_of
