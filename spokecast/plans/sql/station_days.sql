-- Departures per station name and date.
-- uses: departures
SELECT station_name, date, count(*) AS departure_count FROM departures GROUP BY ALL
