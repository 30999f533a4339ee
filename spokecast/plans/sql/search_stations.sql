-- uses: station_history
SELECT * FROM station_history WHERE regexp_matches(station_name, '[Mm][Ii][Tt]')
