-- Batches the processed area lists, names exactly as listed (DuckDB).
SELECT feed, name AS batch FROM zone_files WHERE area = 'processed'
