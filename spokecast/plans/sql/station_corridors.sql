SELECT
    start_station_name,
    end_station_name,
    count(*) AS trip_count,
    100 * count(*) / sum(count(*)) OVER origin AS origin_share_pct,
    median(duration) FILTER (duration > 0 AND duration < 86400) AS median_duration,
    (row_number() OVER (origin ORDER BY count(*) DESC, end_station_name))::INT AS destination_rank
FROM trips
WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY start_station_name, end_station_name
WINDOW origin AS (PARTITION BY start_station_name)
