-- Per feed: distinct alerts, alerts issued after their day, mean and least lead hours (DuckDB).
WITH alerts AS (
    SELECT DISTINCT ON (alert_id) * FROM weather_alerts
)
SELECT feed, count(*) AS alerts,
       count(*) FILTER (WHERE CAST(issued_at AS DATE) > alert_day) AS late_alerts,
       avg(epoch(CAST(alert_day AS TIMESTAMP)) - epoch(issued_at)) / 3600 AS avg_lead_hours,
       min(epoch(CAST(alert_day AS TIMESTAMP)) - epoch(issued_at)) / 3600 AS min_lead_hours
FROM alerts
GROUP BY feed
