-- uses: siting_grid
SELECT
    grid_id,
    count(*) FILTER (is_start) AS start_count,
    count(*) FILTER (NOT is_start) AS end_count,
    end_count - start_count AS net_inflow
FROM (
    SELECT true AS is_start, start_lat AS lat, start_lng AS lon FROM trips
    UNION ALL
    SELECT false, end_lat, end_lng FROM trips
)
JOIN siting_grid ON lat >= lat_min AND lat < lat_max AND lon >= lon_min AND lon < lon_max
GROUP BY grid_id
