-- An edge meets the square if some part of it is left after clipping it on both axes.
-- uses: station_positions, boxed_places
WITH squares AS (
    SELECT
        station_name,
        latitude - degrees(500 / 6371009) AS south,
        latitude + degrees(500 / 6371009) AS north,
        longitude - degrees(500 / 6371009) / cos(radians(latitude)) AS west,
        longitude + degrees(500 / 6371009) / cos(radians(latitude)) AS east
    FROM station_positions
), pairs AS (
    SELECT squares.*, poi_id, area_sqm
    FROM squares
    JOIN boxed_places
        ON lat_min <= north AND lat_max >= south AND lon_min <= east AND lon_max >= west
    WHERE category = 'parks'
), clipped AS (
    SELECT
        *,
        CASE WHEN x1 <> x2 THEN list_sort([(west - x1) / (x2 - x1), (east - x1) / (x2 - x1)])
             WHEN x1 BETWEEN west AND east THEN [0, 1] ELSE [2, 3] END AS along_x,
        CASE WHEN y1 <> y2 THEN list_sort([(south - y1) / (y2 - y1), (north - y1) / (y2 - y1)])
             WHEN y1 BETWEEN south AND north THEN [0, 1] ELSE [2, 3] END AS along_y
    FROM pairs JOIN park_edges USING (poi_id)
), pieces AS (
    SELECT
        station_name,
        poi_id,
        bool_or(greatest(0, along_x[1], along_y[1]) <= least(1, along_x[2], along_y[2]))
        OR count(*) FILTER (
            (x1 > east) <> (x2 > east) AND y1 + (y2 - y1) * (east - x1) / (x2 - x1) > north
        ) % 2 = 1 AS touches
    FROM clipped
    GROUP BY station_name, poi_id, piece
)
SELECT
    station_name,
    poi_id,
    area_sqm,
    coalesce(bool_or(touches OR coalesce(len(polygons), 0) = 0), false) AS touches_outline
FROM pairs JOIN pois USING (poi_id) LEFT JOIN pieces USING (station_name, poi_id)
GROUP BY ALL
