-- uses: departures
WITH arrivals AS (
    SELECT
        station_name,
        date + to_hours(hour) AS hour_start,
        hour_start + INTERVAL 25 HOURS AS closes_at,
        max(start_time) OVER (
            ORDER BY left(source_file, 4) GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock_before,
        max(start_time) OVER () AS final_clock
    FROM departures
)
SELECT
    station_name,
    hour_start,
    count(*) FILTER ((closes_at <= clock_before) IS NOT TRUE) AS on_time_count,
    count(*) FILTER (closes_at <= clock_before) AS late_count,
    CASE WHEN bool_and(closes_at > final_clock) THEN 'open'
         WHEN on_time_count = 0 THEN 'missed'
         ELSE 'published' END AS status
FROM arrivals
GROUP BY station_name, hour_start
