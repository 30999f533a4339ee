-- uses: station_poi_features, grid_poi_features
WITH sites AS (
    SELECT
        *,
        nearby_subway_stations_count + nearby_bus_stops_count + nearby_restaurants_count
            + nearby_shops_count + nearby_offices_count + nearby_universities_count
            + nearby_schools_count + nearby_hospitals_count + nearby_banks_count AS total
    FROM (
        SELECT 'station' AS place_kind, * FROM station_poi_features
        UNION ALL BY NAME
        SELECT 'cell' AS place_kind, * FROM grid_poi_features
    )
)
SELECT
    place_kind,
    count(total) AS place_count,
    count(*) FILTER (total > 0) AS places_with_poi,
    avg(total) AS avg_total_poi,
    avg(nearby_subway_stations_count) AS avg_subway_stations,
    avg(nearby_bus_stops_count) AS avg_bus_stops,
    avg(nearby_restaurants_count) AS avg_restaurants,
    avg(nearby_shops_count) AS avg_shops,
    avg(nearby_offices_count) AS avg_offices,
    avg(nearby_universities_count) AS avg_universities,
    avg(nearby_schools_count) AS avg_schools,
    avg(nearby_hospitals_count) AS avg_hospitals,
    avg(nearby_banks_count) AS avg_banks,
    avg(nearby_parks_area_sqm) AS avg_parks_area_sqm,
    count(*) FILTER (nearby_subway_stations_count > 0) AS transit_hubs,
    count(*) FILTER (nearby_shops_count > 10) AS commercial_areas,
    count(*) FILTER (nearby_universities_count > 0) AS near_university
FROM (VALUES ('station'), ('cell')) AS kinds (place_kind) LEFT JOIN sites USING (place_kind)
GROUP BY place_kind
