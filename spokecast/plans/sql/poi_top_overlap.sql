-- uses: station_poi_layers, station_profiles
SELECT
    category,
    count(station_name) AS overlap_count,
    10e0 * overlap_count AS overlap_pct,
    coalesce(list(station_name ORDER BY station_name) FILTER (station_name IS NOT NULL), [])
        AS common_stations
FROM unnest(['subway_stations', 'bus_stops', 'restaurants', 'shops', 'offices', 'parks',
             'universities', 'schools', 'hospitals', 'banks']) AS categories (category)
LEFT JOIN (
    SELECT layer, station_name
    FROM station_poi_layers
    JOIN (FROM station_profiles ORDER BY avg_departures DESC, station_name LIMIT 10)
        USING (station_name)
    WHERE top_rank IS NOT NULL
) ON layer = category
GROUP BY category
