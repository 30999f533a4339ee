-- uses: station_days_located, station_neighbors
WITH history AS (
    SELECT station_name, avg(departure_count) AS avg_departures
    FROM station_days_located
    WHERE year <= 2023
    GROUP BY station_name
), known AS (
    SELECT
        own.station_name,
        own.avg_departures,
        count(other.station_name) AS nearby_station_count,
        coalesce(avg(other.avg_departures), own.avg_departures) AS popularity
    FROM history own
    LEFT JOIN station_neighbors USING (station_name)
    LEFT JOIN history other ON other.station_name = neighbor
    GROUP BY own.station_name, own.avg_departures
)
SELECT
    station_name,
    avg_departures,
    nearby_station_count,
    coalesce(popularity, median(popularity) OVER ()) AS nearby_avg_popularity
FROM station_positions LEFT JOIN known USING (station_name)
