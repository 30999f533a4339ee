-- The located stations of 2024 with their mean departures per active day.
-- uses: station_days_located
SELECT station_name, latitude, longitude, avg(departure_count) AS demand
FROM station_days_located
WHERE year = 2024
GROUP BY ALL
