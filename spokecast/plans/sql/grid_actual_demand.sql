-- uses: siting_grid, station_demand
SELECT
    grid_id,
    center_lat,
    center_lon,
    coalesce(sum(demand), 0) AS actual_demand,
    count(station_name) AS station_count
FROM siting_grid
LEFT JOIN station_demand
    ON latitude >= lat_min AND latitude < lat_max AND longitude >= lon_min AND longitude < lon_max
GROUP BY ALL
