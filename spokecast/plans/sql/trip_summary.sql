SELECT
    count(*) AS trip_count,
    min(start_time) AS first_start,
    max(start_time) AS last_start,
    count(DISTINCT start_station_id) AS start_station_ids,
    count(DISTINCT end_station_id) AS end_station_ids
FROM trips
