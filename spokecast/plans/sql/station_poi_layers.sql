-- uses: station_poi_features
WITH wide AS (
    SELECT
        station_name,
        nearby_subway_stations_count::DOUBLE AS subway_stations,
        nearby_bus_stops_count::DOUBLE AS bus_stops,
        nearby_restaurants_count::DOUBLE AS restaurants,
        nearby_shops_count::DOUBLE AS shops,
        nearby_offices_count::DOUBLE AS offices,
        nearby_universities_count::DOUBLE AS universities,
        nearby_schools_count::DOUBLE AS schools,
        nearby_hospitals_count::DOUBLE AS hospitals,
        nearby_banks_count::DOUBLE AS banks,
        round(nearby_parks_area_sqm) AS parks
    FROM station_poi_features
), layered AS (
    SELECT
        *,
        min(value) OVER (PARTITION BY layer) AS low,
        max(value) OVER (PARTITION BY layer) AS high,
        row_number() OVER (PARTITION BY layer ORDER BY value DESC, station_name) AS place
    FROM wide UNPIVOT (value FOR layer IN (COLUMNS(* EXCLUDE (station_name))))
)
SELECT
    layer,
    station_name,
    value,
    CASE WHEN low = high THEN 10 WHEN value = 0 THEN 3
         ELSE 5 + 15 * (value - low) / (high - low) END AS marker_size,
    CASE WHEN place <= 10 THEN place::INT END AS top_rank
FROM layered
