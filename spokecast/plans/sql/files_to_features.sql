-- uses: trips, demand_features_poi
SELECT * FROM demand_features_poi
