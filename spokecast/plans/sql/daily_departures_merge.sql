-- uses: departures
SELECT
    station_name,
    date,
    count(*) AS departure_count,
    count(DISTINCT source_file) AS file_count,
    max(source_file) AS last_file
FROM departures
GROUP BY ALL
