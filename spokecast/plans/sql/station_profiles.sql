-- uses: station_poi_features, station_history
SELECT
    station_history.*,
    nearby_subway_stations_count AS subway,
    nearby_restaurants_count AS restaurants,
    nearby_shops_count AS shops,
    nearby_offices_count AS offices,
    nearby_universities_count AS universities,
    subway + restaurants + shops + offices + universities AS total_poi
FROM station_history JOIN station_poi_features USING (station_name)
