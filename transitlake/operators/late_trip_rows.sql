-- Lines dated before their batch period or on/after its end, with the gap in days (DuckDB).
WITH typed AS (
    SELECT feed, batch,
           CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(string_split(trim(Date), '-')[1] || '-' || lpad(string_split(trim(Date), '-')[2], 2, '0')
                              || '-' || lpad(string_split(trim(Date), '-')[3], 2, '0') AS DATE)
           END AS Date
    FROM trip_rows
)
SELECT t.feed, t.batch, t.Date, p.start_date, p.end_date,
       CASE WHEN t.Date < p.start_date THEN 'before' ELSE 'after' END AS direction,
       CAST(CASE WHEN t.Date < p.start_date THEN p.start_date - t.Date ELSE t.Date - p.end_date + 1 END AS INTEGER)
           AS days
FROM typed t
JOIN batch_periods p ON p.feed = t.feed AND p.batch = t.batch
WHERE t.Date IS NOT NULL AND (t.Date < p.start_date OR t.Date >= p.end_date)
