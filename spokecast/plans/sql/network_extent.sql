-- uses: station_positions, siting_grid
SELECT
    count(*) AS station_count,
    count(grid_id) AS stations_on_grid,
    min(latitude) AS lat_min,
    max(latitude) AS lat_max,
    min(longitude) AS lon_min,
    max(longitude) AS lon_max,
    avg(latitude) AS center_lat,
    avg(longitude) AS center_lon,
    (SELECT count(*) FROM siting_grid) AS cell_count,
    count(DISTINCT grid_id) AS cells_with_stations,
    0.191e0 * 111 AS grid_height_km,
    0.197e0 * 111 * cos(radians(42.3225e0)) AS grid_width_km
FROM station_positions
LEFT JOIN siting_grid g
    ON latitude >= g.lat_min AND latitude < g.lat_max
    AND longitude >= g.lon_min AND longitude < g.lon_max
