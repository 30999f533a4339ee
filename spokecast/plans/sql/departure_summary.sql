-- uses: daily_departures, hourly_departures
SELECT
    grain,
    count(date) AS record_count,
    count(DISTINCT station_name) AS station_count,
    min(date) AS first_date,
    max(date) AS last_date,
    (max(date) - min(date))::INT AS span_days,
    sum(departure_count)::BIGINT AS total_departures,
    avg(departure_count) AS mean_departures,
    median(departure_count) AS median_departures,
    max(departure_count) AS max_departures,
    min(departure_count) AS min_departures
FROM (VALUES ('daily'), ('hourly')) AS grains (grain)
LEFT JOIN (
    SELECT 'daily' AS grain, station_name, date, departure_count FROM daily_departures
    UNION ALL
    SELECT 'hourly', station_name, date, departure_count FROM hourly_departures
) USING (grain)
GROUP BY grain
