-- uses: cleaned_lines
SELECT
    source_file,
    line_no,
    field_no::INT AS column_no,
    name AS column_name,
    value,
    start_time,
    start_station_name
FROM trip_file_fields JOIN cleaned_lines USING (source_file, line_no)
WHERE name NOT IN (SELECT name FROM known_columns)
