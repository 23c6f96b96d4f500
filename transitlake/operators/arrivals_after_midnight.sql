-- Per (feed, batch): lines with a parsable arrival, those past midnight and those with minutes over 59 (DuckDB).
WITH parts AS (
    SELECT feed, batch, split_part(ArrivalTime, ':', 1) AS h_text, split_part(ArrivalTime, ':', 2) AS m_text
    FROM trip_rows
),
arrival AS (
    SELECT feed, batch, TRY_CAST(h_text AS BIGINT) AS h, TRY_CAST(m_text AS BIGINT) AS m
    FROM parts
    WHERE regexp_full_match(h_text, '[0-9]+') AND regexp_full_match(m_text, '[0-9]+')
)
SELECT feed, batch, count(*) AS arrivals,
       count(*) FILTER (WHERE h * 60 + m >= 1440) AS past_midnight,
       count(*) FILTER (WHERE m > 59) AS minute_overflow
FROM arrival
WHERE h IS NOT NULL AND m IS NOT NULL
GROUP BY feed, batch
