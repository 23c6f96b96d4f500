-- Every day of each batch period, end date excluded (DuckDB).
SELECT feed, batch, CAST(d AS DATE) AS day
FROM batch_periods, generate_series(start_date, end_date - 1, INTERVAL 1 DAY) AS g(d)
WHERE end_date > start_date
