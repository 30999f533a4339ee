-- uses: hourly_departures
SELECT station_name, date + to_hours(hour) AS hour_start, time_category, departure_count
FROM hourly_departures
