-- uses: station_profiles
SELECT
    ranked_by,
    (row_number() OVER (PARTITION BY ranked_by ORDER BY score DESC, station_name))::INT
        AS station_rank,
    station_name, total_departures, avg_departures, total_poi
FROM station_profiles, LATERAL (VALUES
    ('total_departures', total_departures::DOUBLE, 20),
    ('avg_departures', avg_departures, 10),
    ('total_poi', total_poi, 10)
) AS lists (ranked_by, score, length)
QUALIFY station_rank <= length
