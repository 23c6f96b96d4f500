-- Per (feed, batch name) in any area: which areas list it, and whether it is processed (DuckDB).
WITH named AS (
    SELECT area, feed,
           CASE WHEN area IN ('raw_archive', 'processed_archive') AND starts_with(name, 'archive_')
                THEN substr(name, 29) ELSE name END AS batch
    FROM zone_files
),
flags AS (
    SELECT feed, batch, bool_or(area = 'raw') AS in_raw, bool_or(area = 'processed') AS in_processed,
           bool_or(area = 'raw_archive') AS in_raw_archive,
           bool_or(area = 'processed_archive') AS in_processed_archive
    FROM named
    GROUP BY feed, batch
)
SELECT *, in_processed OR in_processed_archive AS done FROM flags
