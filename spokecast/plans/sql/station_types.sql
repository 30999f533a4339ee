-- uses: station_poi_features, station_history
WITH best AS (
    SELECT station_name, latitude, longitude, kind, score
    FROM station_poi_features, LATERAL (VALUES
        (1, 'Transit Hub', 3e0 * is_transit_hub + 2 * nearby_subway_stations_count),
        (2, 'Commercial',
            3 * is_commercial_area + (nearby_shops_count + nearby_restaurants_count) / 10),
        (3, 'University', 5 * is_near_university),
        (4, 'Park/Recreation', nearby_parks_area_sqm / 10000),
        (5, 'Office', nearby_offices_count / 5)
    ) AS scores (listed, kind, score)
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY score DESC, listed) = 1
)
SELECT
    station_name,
    latitude,
    longitude,
    CASE WHEN score < 2 THEN 'Residential' ELSE kind END AS station_type,
    avg_departures,
    coalesce(5 + 15 * (avg_departures - min(avg_departures) OVER ())
                 / nullif(max(avg_departures) OVER () - min(avg_departures) OVER (), 0),
             10) AS marker_size
FROM best JOIN station_history USING (station_name)
