-- uses: neighbor_popularity, holidays, weather_days
SELECT
    station_days_located.*,
    (holiday_name IS NOT NULL)::INT AS is_holiday,
    nearby_avg_popularity,
    weather_days.* EXCLUDE (station_name, date, request_id)
FROM station_days_located
JOIN neighbor_popularity USING (station_name)
LEFT JOIN holidays USING (date)
LEFT JOIN weather_days USING (station_name, date)
