-- Every ordered pair of different stations within 1 km.
-- uses: station_positions
SELECT a.station_name, b.station_name AS neighbor
FROM station_positions a
JOIN station_positions b
    ON a.station_name <> b.station_name
    AND 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 1
