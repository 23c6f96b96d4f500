-- Every line with whether its typed Date is a bad-weather day of its feed (DuckDB).
WITH bad_days AS (
    SELECT DISTINCT feed, alert_day FROM weather_alerts WHERE level IN ('orange', 'red')
),
typed AS (
    SELECT feed, batch,
           CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(string_split(trim(Date), '-')[1] || '-' || lpad(string_split(trim(Date), '-')[2], 2, '0')
                              || '-' || lpad(string_split(trim(Date), '-')[3], 2, '0') AS DATE)
           END AS Date
    FROM trip_rows
)
SELECT t.feed, t.batch, t.Date,
       CASE WHEN t.Date IS NOT NULL THEN b.alert_day IS NOT NULL END AS bad_weather
FROM typed t
LEFT JOIN bad_days b ON b.feed = t.feed AND b.alert_day = t.Date
