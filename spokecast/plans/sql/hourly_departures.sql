-- uses: calendar
SELECT
    station_name, date, hour, year, month, day, day_of_week, is_weekend, season,
    CASE WHEN hour < 6 THEN 'Night' WHEN hour < 10 THEN 'Morning_Rush' WHEN hour < 16 THEN 'Midday'
         WHEN hour < 20 THEN 'Evening_Rush' ELSE 'Evening' END AS time_category,
    count(*) AS departure_count
FROM departures JOIN calendar USING (date)
GROUP BY ALL
