-- Each station name's active days, departures and time in service.
-- uses: station_days
SELECT
    station_name,
    count(*) AS days_count,
    sum(departure_count)::BIGINT AS total_departures,
    sum(departure_count)::BIGINT / count(*) AS avg_departures,
    min(date) AS first_date,
    max(date) AS last_date,
    (max(date) - min(date)) / 365 AS years_active
FROM station_days
GROUP BY station_name
