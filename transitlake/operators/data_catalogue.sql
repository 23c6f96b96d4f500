-- Type, completeness, range and most common value of every column of the source tables (DuckDB).
WITH cells AS (
    SELECT 'trip_rows' AS table_name, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trip_rows) UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL
    SELECT 'batch_periods' AS table_name, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM batch_periods) UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL
    SELECT 'zone_files' AS table_name, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM zone_files) UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL
    SELECT 'weather_alerts' AS table_name, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_alerts) UNPIVOT INCLUDE NULLS (value FOR name IN (*))
    UNION ALL
    SELECT 'vehicle_trips' AS table_name, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicle_trips) UNPIVOT INCLUDE NULLS (value FOR name IN (*))
),
columns AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('trip_rows', 'batch_periods', 'zone_files', 'weather_alerts', 'vehicle_trips')
),
counted AS (
    SELECT c.table_name, column_name, value, count(*) AS n,
           row(CASE data_type WHEN 'bigint' THEN value::BIGINT END, value) AS sorted
    FROM cells c JOIN columns k ON k.table_name = c.table_name AND k.column_name = c.name
    GROUP BY ALL
),
described AS (
    SELECT table_name, column_name, sum(n) AS total_rows, sum(n) FILTER (value IS NULL) AS nulls,
           count(value) AS distinct_values, arg_min(value, sorted) AS smallest, arg_max(value, sorted) AS largest,
           first(value ORDER BY n DESC, sorted) FILTER (value IS NOT NULL) AS top_value,
           max(n) FILTER (value IS NOT NULL) AS top_rows
    FROM counted
    GROUP BY ALL
)
SELECT table_name, column_name, position, data_type, coalesce(total_rows, 0)::BIGINT AS total_rows,
       coalesce(nulls, 0)::BIGINT AS nulls, coalesce(distinct_values, 0) AS distinct_values, smallest, largest, top_value,
       coalesce(top_rows, 0) AS top_rows
FROM columns LEFT JOIN described USING (table_name, column_name)
