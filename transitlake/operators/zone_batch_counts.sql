-- Files per (area, feed) for the four areas and every feed listed anywhere, zero included (DuckDB).
WITH areas(area) AS (VALUES ('raw'), ('processed'), ('raw_archive'), ('processed_archive')),
feeds AS (SELECT DISTINCT feed FROM zone_files)
SELECT a.area, f.feed, count(z.name) AS files
FROM areas a CROSS JOIN feeds f
LEFT JOIN zone_files z ON z.area = a.area AND z.feed = f.feed
GROUP BY a.area, f.feed
