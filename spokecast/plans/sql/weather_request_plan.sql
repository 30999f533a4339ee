-- uses: station_days_located, weather_days
WITH RECURSIVE pending AS (
    SELECT * FROM station_days_located ANTI JOIN weather_days USING (station_name, date)
), starts AS (
    SELECT station_name, min(date) AS start_date, max(date) AS last_date FROM pending GROUP BY ALL
    UNION ALL
    SELECT station_name, (start_date + INTERVAL 2 YEAR)::DATE, last_date
    FROM starts
    WHERE start_date + INTERVAL 2 YEAR <= last_date
), spans AS (
    SELECT *, least(last_date, (start_date + INTERVAL 2 YEAR)::DATE - 1) AS end_date FROM starts
)
SELECT
    station_name,
    (row_number() OVER (PARTITION BY station_name ORDER BY start_date))::INTEGER AS request_no,
    latitude,
    longitude,
    start_date,
    end_date,
    count(*) AS days_pending
FROM spans JOIN pending USING (station_name)
WHERE date BETWEEN start_date AND end_date
GROUP BY station_name, latitude, longitude, start_date, end_date
