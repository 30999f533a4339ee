-- The 43 by 44 cells of the siting grid.
SELECT
    grid_id, grid_row, grid_col,
    (lat_min + lat_max) / 2 AS center_lat,
    (lon_min + lon_max) / 2 AS center_lon,
    lat_min, lat_max, lon_min, lon_max
FROM (
    SELECT
        r * 44 + c AS grid_id,
        r::INT AS grid_row,
        c::INT AS grid_col,
        42.227e0 + r * 0.0045e0 AS lat_min,
        42.227e0 + (r + 1) * 0.0045e0 AS lat_max,
        -71.191e0 + c * 0.0045e0 AS lon_min,
        -71.191e0 + (c + 1) * 0.0045e0 AS lon_max
    FROM range(43) AS row_numbers (r), range(44) AS column_numbers (c)
)
