-- Every field of every data line of a readable file, under its header name.
-- uses: trip_file_status
SELECT
    l.source_file,
    l.line_no,
    i AS field_no,
    s.names[i] AS name,
    CASE WHEN l.fields[i] NOT IN ('', 'NULL', 'null', 'NA', 'N/A', 'NaN', 'nan')
         THEN l.fields[i] END AS value
FROM trip_file_lines l
JOIN trip_file_status s USING (source_file), unnest(generate_series(1, len(s.names))) AS t(i)
WHERE s.is_readable AND l.line_no > s.header_line
