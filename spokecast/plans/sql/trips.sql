-- Puts the cleaned files in the place of the trip log for the statements that follow it.
-- uses: clean_trip_files
SELECT * FROM clean_trip_files
