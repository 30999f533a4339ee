-- uses: clean_trip_files
SELECT * FROM clean_trip_files
