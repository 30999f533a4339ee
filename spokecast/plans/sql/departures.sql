-- The trips that have a start time and station.
SELECT
    *,
    start_station_name AS station_name,
    start_time::DATE AS date,
    hour(start_time)::INT AS hour,
    start_lat BETWEEN 42.2e0 AND 42.5e0 AND start_lng BETWEEN -71.2e0 AND -70.9e0 AS in_area
FROM trips
WHERE start_time IS NOT NULL AND start_station_name IS NOT NULL
