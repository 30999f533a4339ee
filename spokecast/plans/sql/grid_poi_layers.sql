-- uses: grid_poi_features
WITH wide AS (
    SELECT
        grid_id,
        nearby_subway_stations_count::DOUBLE AS subway_stations,
        nearby_bus_stops_count::DOUBLE AS bus_stops,
        nearby_restaurants_count::DOUBLE AS restaurants,
        nearby_shops_count::DOUBLE AS shops,
        nearby_offices_count::DOUBLE AS offices,
        nearby_universities_count::DOUBLE AS universities,
        nearby_schools_count::DOUBLE AS schools,
        nearby_hospitals_count::DOUBLE AS hospitals,
        nearby_banks_count::DOUBLE AS banks,
        nearby_parks_area_sqm AS parks,
        subway_stations + bus_stops + restaurants + shops + offices + universities + schools
            + hospitals + banks AS total
    FROM grid_poi_features
)
SELECT
    layer,
    grid_id,
    value,
    5 + 25 * value / max(value) OVER (PARTITION BY layer) AS marker_size,
    CASE WHEN layer = 'total' AND row_number() OVER richest <= 10
         THEN (row_number() OVER richest)::INT END AS top_rank
FROM wide UNPIVOT (value FOR layer IN (COLUMNS(* EXCLUDE (grid_id))))
WHERE value > 0
WINDOW richest AS (PARTITION BY layer ORDER BY value DESC, grid_id)
