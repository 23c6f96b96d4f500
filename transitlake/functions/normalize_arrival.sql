-- Arrival clock repaired: minute over 59 carries one hour, hour over 23 resets to 0 (DuckDB).
WITH parts AS (
    SELECT feed, batch, ArrivalTime,
           split_part(ArrivalTime, ':', 1) AS h_text, split_part(ArrivalTime, ':', 2) AS m_text
    FROM trip_rows
),
clock AS (
    SELECT *,
           CASE WHEN regexp_full_match(h_text, '[0-9]+') AND regexp_full_match(m_text, '[0-9]+')
                THEN TRY_CAST(h_text AS BIGINT) END AS h,
           CASE WHEN regexp_full_match(h_text, '[0-9]+') AND regexp_full_match(m_text, '[0-9]+')
                THEN TRY_CAST(m_text AS BIGINT) END AS m
    FROM parts
),
repaired AS (
    SELECT *, CASE WHEN m > 59 THEN h + 1 ELSE h END AS h1, CASE WHEN m > 59 THEN 0 ELSE m END AS m1
    FROM clock
)
SELECT feed, batch, ArrivalTime AS raw_arrival,
       lpad(CAST(CASE WHEN h1 > 23 THEN 0 ELSE h1 END AS VARCHAR), 2, '0') || ':'
           || CASE WHEN m1 < 10 THEN '0' ELSE '' END || CAST(m1 AS VARCHAR) AS ArrivalTime
FROM repaired
