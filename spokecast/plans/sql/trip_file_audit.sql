-- uses: trip_file_rows
WITH counts AS (
    SELECT
        source_file,
        count(r.source_file) AS original_rows,
        count(*) FILTER (fault = 'missing_time') AS missing_time,
        count(*) FILTER (fault = 'invalid_duration') AS invalid_duration,
        count(*) FILTER (fault = 'invalid_coordinates') AS invalid_coordinates,
        count(fault) AS total_removed,
        original_rows - total_removed AS cleaned_rows,
        100 * total_removed / nullif(original_rows, 0) AS removal_rate
    FROM trip_file_status LEFT JOIN trip_file_rows r USING (source_file)
    WHERE is_readable
    GROUP BY source_file
)
SELECT
    source_file,
    CASE WHEN is_readable THEN 'read' ELSE 'unreadable' END AS status,
    counts.* EXCLUDE (source_file)
FROM trip_file_status LEFT JOIN counts USING (source_file)
