-- Per (feed, alert day): distinct alerts, highest level, first issue time, lateness and bad weather (DuckDB).
WITH alerts AS (
    SELECT DISTINCT ON (alert_id) * FROM weather_alerts
),
agg AS (
    SELECT feed, alert_day, count(*) AS alerts,
           max(CASE level WHEN 'yellow' THEN 1 WHEN 'orange' THEN 2 WHEN 'red' THEN 3 END) AS rank,
           min(issued_at) AS first_issued
    FROM alerts
    GROUP BY feed, alert_day
)
SELECT feed, alert_day, alerts,
       CASE rank WHEN 1 THEN 'yellow' WHEN 2 THEN 'orange' WHEN 3 THEN 'red' END AS max_level,
       first_issued, CAST(first_issued AS DATE) > alert_day AS issued_late, coalesce(rank >= 2, false) AS bad_weather
FROM agg
