-- Per non-empty batch period: days, days with trips, missing days, lines inside and outside (DuckDB).
WITH typed AS (
    SELECT feed, batch,
           CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(string_split(trim(Date), '-')[1] || '-' || lpad(string_split(trim(Date), '-')[2], 2, '0')
                              || '-' || lpad(string_split(trim(Date), '-')[3], 2, '0') AS DATE)
           END AS Date
    FROM trip_rows
)
SELECT p.feed, p.batch, CAST(p.end_date - p.start_date AS INTEGER) AS days,
       CAST(count(DISTINCT t.Date) FILTER (WHERE t.Date >= p.start_date AND t.Date < p.end_date) AS INTEGER)
           AS days_with_trips,
       CAST(p.end_date - p.start_date
            - count(DISTINCT t.Date) FILTER (WHERE t.Date >= p.start_date AND t.Date < p.end_date) AS INTEGER)
           AS missing_days,
       count(*) FILTER (WHERE t.Date >= p.start_date AND t.Date < p.end_date) AS lines_in_period,
       count(t.batch) FILTER (WHERE NOT coalesce(t.Date >= p.start_date AND t.Date < p.end_date, false))
           AS lines_outside
FROM batch_periods p
LEFT JOIN typed t ON t.feed = p.feed AND t.batch = p.batch
WHERE p.end_date > p.start_date
GROUP BY p.feed, p.batch, p.start_date, p.end_date
