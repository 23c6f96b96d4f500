-- Processed feed folders of exactly five files: the first three names and their archive names (DuckDB).
WITH ranked AS (
    SELECT feed, name, row_number() OVER (PARTITION BY feed ORDER BY name COLLATE C) AS position,
           count(*) OVER (PARTITION BY feed) AS files
    FROM zone_files
    WHERE area = 'processed'
)
SELECT feed, name, 'archive_2023-07-31_12-00-00-' || name AS archive_name
FROM ranked
WHERE files = 5 AND position <= 3
