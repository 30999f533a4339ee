-- uses: station_days, weather_days
SELECT
    station_name,
    count(*) AS days_needed,
    count(request_id) AS days_done,
    days_needed - days_done AS days_pending,
    min(date) FILTER (request_id IS NULL) AS first_pending,
    max(date) FILTER (request_id IS NULL) AS last_pending
FROM station_days LEFT JOIN weather_days USING (station_name, date)
GROUP BY station_name
