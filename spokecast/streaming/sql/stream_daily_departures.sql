-- uses: departures
SELECT
    station_name,
    date,
    count(*) AS departure_count,
    min(start_time) AS first_departure,
    max(start_time) AS last_departure
FROM departures
GROUP BY ALL
