-- uses: station_days_located, weather_days
SELECT
    station_name, date, latitude, longitude, departure_count,
    weather_days.* EXCLUDE (station_name, date, request_id)
FROM station_days_located LEFT JOIN weather_days USING (station_name, date)
