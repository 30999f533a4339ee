-- uses: station_positions, boxed_places
SELECT
    station_name,
    latitude,
    longitude,
    count(*) FILTER (category = 'subway_stations') AS nearby_subway_stations_count,
    count(*) FILTER (category = 'bus_stops') AS nearby_bus_stops_count,
    count(*) FILTER (category = 'restaurants') AS nearby_restaurants_count,
    count(*) FILTER (category = 'shops') AS nearby_shops_count,
    count(*) FILTER (category = 'offices') AS nearby_offices_count,
    count(*) FILTER (category = 'universities') AS nearby_universities_count,
    count(*) FILTER (category = 'schools') AS nearby_schools_count,
    count(*) FILTER (category = 'hospitals') AS nearby_hospitals_count,
    count(*) FILTER (category = 'banks') AS nearby_banks_count,
    coalesce(sum(area_sqm) FILTER (category = 'parks'), 0) AS nearby_parks_area_sqm,
    nearby_restaurants_count + nearby_shops_count + nearby_banks_count AS total_amenities,
    (nearby_subway_stations_count > 0)::INT AS is_transit_hub,
    (nearby_shops_count > 10)::INT AS is_commercial_area,
    (nearby_universities_count > 0)::INT AS is_near_university
FROM station_positions
LEFT JOIN boxed_places p
    ON p.lat_min <= latitude + degrees(500 / 6371009)
    AND p.lat_max >= latitude - degrees(500 / 6371009)
    AND p.lon_min <= longitude + degrees(500 / 6371009) / cos(radians(latitude))
    AND p.lon_max >= longitude - degrees(500 / 6371009) / cos(radians(latitude))
GROUP BY station_name, latitude, longitude
