-- uses: departures
SELECT
    station_name,
    count(*) AS departure_count,
    count(DISTINCT date) AS active_days,
    min(start_time) AS first_seen,
    max(start_time) AS last_seen,
    first(start_station_id ORDER BY start_time DESC, start_station_id DESC)
        FILTER (start_station_id IS NOT NULL) AS latest_station_id
FROM departures
GROUP BY station_name
