-- Raw files whose feed lists a processed file of the same name (DuckDB).
SELECT r.feed, r.name AS batch
FROM zone_files r
WHERE r.area = 'raw'
  AND EXISTS (SELECT 1 FROM zone_files p
              WHERE p.area = 'processed' AND p.feed = r.feed AND p.name = r.name)
