WITH RECURSIVE uses AS (
    SELECT start_station_name AS station_name, start_station_id AS id, count(*) AS n
    FROM trips
    WHERE start_station_name IS NOT NULL
    GROUP BY ALL
), reach AS (
    SELECT DISTINCT station_name, station_name AS other FROM uses
    UNION
    SELECT reach.station_name, b.station_name
    FROM reach JOIN uses a ON a.station_name = other JOIN uses b ON b.id = a.id
)
SELECT
    reach.station_name,
    min(other) AS group_name,
    count(DISTINCT other) AS group_size,
    sum(n)::BIGINT AS group_trips
FROM reach JOIN uses ON uses.station_name = other
GROUP BY ALL
