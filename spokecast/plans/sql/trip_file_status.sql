-- Each CSV file's header, and whether the file can be read.
-- uses: trip_file_lines
SELECT
    source_file,
    min(line_no) AS header_line,
    arg_min(fields, line_no) AS names,
    coalesce(max(len(fields)) = len(arg_min(fields, line_no)), false) AS is_readable
FROM (SELECT DISTINCT source_file FROM trip_csv_lines WHERE source_file LIKE '%.csv')
LEFT JOIN trip_file_lines USING (source_file)
GROUP BY source_file
