SELECT poi_id, category, tags['name'] AS poi_name
FROM pois, LATERAL (VALUES
    ('subway_stations', tags['railway'] = 'station' OR tags['station'] = 'subway'),
    ('bus_stops', tags['highway'] = 'bus_stop'),
    ('restaurants', tags['amenity'] IN ('restaurant', 'cafe', 'fast_food')),
    ('shops', tags['shop'] IS NOT NULL),
    ('offices', tags['office'] IS NOT NULL),
    ('parks', tags['leisure'] = 'park'),
    ('universities', tags['amenity'] = 'university'),
    ('schools', tags['amenity'] = 'school'),
    ('hospitals', tags['amenity'] = 'hospital'),
    ('banks', tags['amenity'] = 'bank')
) AS rules (category, matches)
WHERE matches
