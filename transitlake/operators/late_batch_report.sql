-- Batches with lines dated outside their own period, and how many (DuckDB).
WITH typed AS (
    SELECT feed, batch,
           CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(string_split(trim(Date), '-')[1] || '-' || lpad(string_split(trim(Date), '-')[2], 2, '0')
                              || '-' || lpad(string_split(trim(Date), '-')[3], 2, '0') AS DATE)
           END AS Date
    FROM trip_rows
)
SELECT t.feed, t.batch, count(*) AS lines,
       count(*) FILTER (WHERE Date < start_date OR Date >= end_date) AS outside_lines,
       count(*) FILTER (WHERE Date < start_date) AS before_lines,
       count(*) FILTER (WHERE Date >= end_date AND Date >= start_date) AS after_lines,
       min(Date) FILTER (WHERE Date < start_date OR Date >= end_date) AS first_date,
       max(Date) FILTER (WHERE Date < start_date OR Date >= end_date) AS last_date,
       count(*) OVER (PARTITION BY t.feed) AS late_batches
FROM typed t
JOIN (SELECT DISTINCT feed, batch, start_date, end_date FROM batch_periods) p ON p.feed = t.feed AND p.batch = t.batch
GROUP BY t.feed, t.batch
HAVING outside_lines > 0
