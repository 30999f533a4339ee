WITH rides AS (
    SELECT DISTINCT bike_id, start_time, end_time, start_station_name, end_station_name
    FROM trips
    WHERE bike_id IS NOT NULL AND end_time >= start_time
), moves AS (
    SELECT
        lag(end_station_name) OVER in_order AS origin,
        start_station_name AS target,
        date_trunc('month', start_time)::DATE AS month_start
    FROM rides
    WINDOW in_order AS (
        PARTITION BY bike_id
        ORDER BY start_time, end_time, start_station_name NULLS LAST, end_station_name NULLS LAST
    )
    QUALIFY origin <> target AND start_time >= lag(end_time) OVER in_order
)
SELECT
    station_name,
    month_start,
    coalesce(added, 0) AS bikes_added,
    coalesce(removed, 0) AS bikes_removed,
    bikes_added - bikes_removed AS net_added
FROM (SELECT target AS station_name, month_start, count(*) AS added FROM moves GROUP BY ALL)
FULL JOIN (SELECT origin AS station_name, month_start, count(*) AS removed FROM moves GROUP BY ALL)
    USING (station_name, month_start)
