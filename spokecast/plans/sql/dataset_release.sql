-- uses: trip_validation, newest_weather, boxed_places
WITH valid AS MATERIALIZED (
    SELECT *, start_station_name AS station_name, start_time::DATE AS date
    FROM (SELECT * FROM trips EXCEPT ALL SELECT * EXCLUDE (reject_reason) FROM trip_validation)
), named AS (
    SELECT * FROM valid WHERE station_name IS NOT NULL
), with_amenities AS (
    SELECT DISTINCT station_name
    FROM (SELECT station_name, median(start_lat) AS lat, median(start_lng) AS lon FROM named GROUP BY ALL)
    JOIN boxed_places
        ON lat_min <= lat + degrees(500 / 6371009)
        AND lat_max >= lat - degrees(500 / 6371009)
        AND lon_min <= lon + degrees(500 / 6371009) / cos(radians(lat))
        AND lon_max >= lon - degrees(500 / 6371009) / cos(radians(lat))
    WHERE category IN ('restaurants', 'shops', 'banks')
), published AS (
    SELECT 'trips' AS table_name, station_name, date, (station_name IS NOT NULL)::BIGINT AS n FROM valid
    UNION ALL
    SELECT 'daily', station_name, date, count(*) FROM named
    GROUP BY station_name, date, round_even(start_lat * 1000, 0), round_even(start_lng * 1000, 0)
    UNION ALL
    SELECT 'hourly', station_name, date, count(*) FROM named GROUP BY station_name, date, hour(start_time)
    UNION ALL
    SELECT 'features', station_name, date, count(*) FROM named GROUP BY station_name, date
)
SELECT
    table_name,
    year(date)::INT AS year,
    count(*) AS row_count,
    min(date) AS first_date,
    max(date) AS last_date,
    count(DISTINCT station_name) AS station_count,
    sum(n)::BIGINT AS departures,
    CASE WHEN table_name = 'features' THEN count(temperature_2m_mean) END AS rows_with_weather,
    CASE WHEN table_name = 'features'
         THEN count(*) FILTER (station_name IN (FROM with_amenities)) END AS rows_with_amenities
FROM published LEFT JOIN newest_weather USING (station_name, date)
GROUP BY table_name, year(date)
