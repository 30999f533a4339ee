-- uses: station_days_located
WITH stations AS (
    SELECT
        station_name,
        latitude,
        longitude,
        count(*) AS active_days,
        avg(departure_count) AS avg_departures
    FROM station_days_located
    WHERE year = 2024
    GROUP BY ALL
), placed AS (
    SELECT station_name, min(cell_id) AS cell_id
    FROM stations
    JOIN cell_forecasts
        ON latitude >= lat_min AND latitude < lat_max
        AND longitude >= lon_min AND longitude < lon_max
    WHERE isfinite(predicted_demand)
    GROUP BY ALL
), nearest AS (
    SELECT
        own.station_name,
        other.station_name AS nearest_station,
        round(2 * 6371 * asin(sqrt(
            pow(sin(radians(other.latitude - own.latitude) / 2), 2)
            + cos(radians(own.latitude)) * cos(radians(other.latitude))
                * pow(sin(radians(other.longitude - own.longitude) / 2), 2)
        )), 6) AS nearest_km
    FROM stations own JOIN stations other ON own.station_name != other.station_name
    QUALIFY row_number() OVER (PARTITION BY own.station_name ORDER BY nearest_km, nearest_station) = 1
)
SELECT
    station_name,
    active_days,
    avg_departures,
    row_number() OVER (ORDER BY avg_departures, station_name) AS candidate_rank,
    cell_id,
    predicted_demand,
    nearest_station,
    nearest_km
FROM stations
LEFT JOIN placed USING (station_name)
LEFT JOIN cell_forecasts USING (cell_id)
LEFT JOIN nearest USING (station_name)
