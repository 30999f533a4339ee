-- uses: demand_features, station_poi_features
SELECT demand_features.*, station_poi_features.* EXCLUDE (station_name, latitude, longitude)
FROM demand_features JOIN station_poi_features USING (station_name)
