-- uses: station_days, station_positions, calendar
SELECT station_name, date, latitude, longitude, departure_count, calendar.* EXCLUDE (date)
FROM station_days JOIN station_positions USING (station_name) JOIN calendar USING (date)
