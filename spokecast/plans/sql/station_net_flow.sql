WITH moves AS (
    SELECT start_station_name AS station_name, start_time AS moment, -1 AS change FROM trips
    UNION ALL
    SELECT end_station_name, end_time, 1 FROM trips
), running AS (
    SELECT
        *, sum(change) OVER (PARTITION BY station_name, moment::DATE ORDER BY moment) AS balance
    FROM moves
    WHERE station_name IS NOT NULL AND moment IS NOT NULL
)
SELECT
    station_name,
    moment::DATE AS date,
    count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals,
    arrivals - departures AS net_flow,
    abs(least(0, min(balance)))::BIGINT AS bikes_needed,
    greatest(0, max(balance))::BIGINT AS docks_needed
FROM running
GROUP BY station_name, date
