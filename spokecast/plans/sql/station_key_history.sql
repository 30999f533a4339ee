-- uses: departures
WITH kept AS (
    SELECT
        station_name,
        date,
        round_even(start_lat * 1000, 0)::INT AS lat_milli,
        round_even(start_lng * 1000, 0)::INT AS lng_milli,
        count(DISTINCT (lat_milli, lng_milli)) OVER (PARTITION BY station_name, date) AS spots
    FROM departures
    WHERE in_area
), spots AS (
    SELECT
        station_name,
        lat_milli,
        lng_milli,
        count(*) AS departure_count,
        min(date) AS first_date,
        max(date) AS last_date,
        count(DISTINCT date) FILTER (spots > 1) AS split_days
    FROM kept
    GROUP BY ALL
), main AS (
    SELECT DISTINCT ON (station_name)
        station_name, lat_milli / 1000 AS lat, lng_milli / 1000 AS lon
    FROM spots
    ORDER BY departure_count DESC, lat_milli, lng_milli
)
SELECT
    spots.*,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(lat_milli / 1000 - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(lat_milli / 1000))
          * pow(sin(radians(lng_milli / 1000 - lon) / 2), 2))) AS distance_km
FROM spots JOIN main USING (station_name)
