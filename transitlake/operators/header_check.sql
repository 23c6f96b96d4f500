-- Header check of every raw file: empty, wrong column count, wrong names, or ok (DuckDB).
WITH cleaned AS (
    SELECT feed, name, first_line,
           regexp_replace(regexp_replace(first_line, '^\x{FEFF}', ''), '\r$', '') AS line
    FROM zone_files
    WHERE area = 'raw'
),
checked AS (
    SELECT feed, name,
           CASE WHEN first_line IS NULL THEN 'empty'
                WHEN len(string_split(line, ',')) <> 9 THEN 'columns'
                WHEN list_transform(string_split(line, ','), lambda x: lower(trim(x)))
                     <> ['date', 'transporttype', 'route', 'departuretime', 'arrivaltime', 'passengers',
                         'departurestation', 'arrivalstation', 'delay'] THEN 'names'
                ELSE 'ok' END AS reason
    FROM cleaned
)
SELECT feed, name, reason = 'ok' AS ok, reason FROM checked
