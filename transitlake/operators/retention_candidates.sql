-- Per live area and feed folder of exactly five files: the first three names in binary order (DuckDB).
WITH ranked AS (
    SELECT area, feed, name,
           row_number() OVER (PARTITION BY area, feed ORDER BY name COLLATE C) AS position,
           count(*) OVER (PARTITION BY area, feed) AS files
    FROM zone_files
    WHERE area IN ('raw', 'processed')
)
SELECT area, feed, name, CAST(position AS INTEGER) AS position
FROM ranked
WHERE files = 5 AND position <= 3
