-- uses: trip_file_fields
WITH keyed AS (
    SELECT
        source_file,
        line_no,
        value AS station_name,
        list_position(['start_station_name', 'start station name', 'start Station name'], name)
            AS preference
    FROM trip_file_fields
    WHERE preference IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY preference, field_no) = 1
)
SELECT
    source_file,
    row_number() OVER (PARTITION BY source_file ORDER BY station_name NULLS LAST, line_no)
        AS position,
    line_no,
    station_name
FROM keyed
