-- uses: trip_file_rows
SELECT * EXCLUDE (line_no, present, fault) FROM trip_file_rows
