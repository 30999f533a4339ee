-- uses: station_days, calendar
SELECT day_of_week, day_name, count(*) AS station_days, avg(departure_count) AS avg_departures
FROM station_days JOIN calendar USING (date)
GROUP BY ALL
