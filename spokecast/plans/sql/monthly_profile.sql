-- uses: station_days, calendar
SELECT
    month,
    avg(departure_count) FILTER (is_weekend = 0) AS weekday_avg,
    avg(departure_count) FILTER (is_weekend = 1) AS weekend_avg
FROM station_days JOIN calendar USING (date)
GROUP BY month
