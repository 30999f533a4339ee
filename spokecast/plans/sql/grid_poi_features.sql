-- uses: siting_grid, boxed_places
SELECT
    grid_id,
    center_lat,
    center_lon,
    count(*) FILTER (category = 'subway_stations') AS nearby_subway_stations_count,
    count(*) FILTER (category = 'bus_stops') AS nearby_bus_stops_count,
    count(*) FILTER (category = 'restaurants') AS nearby_restaurants_count,
    count(*) FILTER (category = 'shops') AS nearby_shops_count,
    count(*) FILTER (category = 'offices') AS nearby_offices_count,
    count(*) FILTER (category = 'universities') AS nearby_universities_count,
    count(*) FILTER (category = 'schools') AS nearby_schools_count,
    count(*) FILTER (category = 'hospitals') AS nearby_hospitals_count,
    count(*) FILTER (category = 'banks') AS nearby_banks_count,
    coalesce(sum(area_sqm) FILTER (category = 'parks'), 0) AS nearby_parks_area_sqm
FROM siting_grid
LEFT JOIN boxed_places p
    ON p.lat_min <= center_lat + degrees(500 / 6371009)
    AND p.lat_max >= center_lat - degrees(500 / 6371009)
    AND p.lon_min <= center_lon + degrees(500 / 6371009) / cos(radians(center_lat))
    AND p.lon_max >= center_lon - degrees(500 / 6371009) / cos(radians(center_lat))
GROUP BY grid_id, center_lat, center_lon
