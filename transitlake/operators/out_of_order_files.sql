-- Raw files with the count of same-feed raw files of a larger name that landed earlier (DuckDB).
SELECT a.feed, a.name, a.modified_at, count(*) AS overtaken_by
FROM zone_files a
JOIN zone_files b
  ON b.area = 'raw' AND b.feed = a.feed AND b.name > a.name AND b.modified_at < a.modified_at
WHERE a.area = 'raw'
GROUP BY a.feed, a.name, a.modified_at
