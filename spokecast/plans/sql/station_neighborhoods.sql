-- uses: station_neighbors, station_history
WITH RECURSIVE reach AS (
    SELECT station_name, station_name AS other FROM station_positions
    UNION
    SELECT reach.station_name, neighbor
    FROM reach JOIN station_neighbors n ON n.station_name = other
)
SELECT
    reach.station_name,
    min(other) AS area_name,
    (SELECT count(*) FROM station_neighbors n WHERE n.station_name = reach.station_name)
        AS neighbor_count,
    count(*) AS area_size,
    sum(total_departures)::BIGINT AS area_departures
FROM reach JOIN station_history h ON h.station_name = other
GROUP BY reach.station_name
