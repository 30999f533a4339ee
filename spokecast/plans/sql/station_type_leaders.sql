-- uses: station_types
SELECT
    station_type,
    count(*) AS station_count,
    CASE station_type
        WHEN 'Transit Hub'
        THEN list(station_name ORDER BY nearby_subway_stations_count DESC, station_name)[:3]
        WHEN 'Commercial'
        THEN list(station_name
                  ORDER BY nearby_shops_count + nearby_restaurants_count DESC, station_name)[:3]
        WHEN 'University' THEN list(station_name ORDER BY station_name)[:5]
        ELSE []
    END AS leaders
FROM station_types JOIN station_poi_features USING (station_name)
GROUP BY station_type
