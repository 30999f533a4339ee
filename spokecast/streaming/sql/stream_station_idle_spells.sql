-- uses: departures
WITH moments AS (
    SELECT
        station_name,
        start_time AS idle_from,
        lead(start_time) OVER in_order AS idle_until,
        epoch_us(coalesce(idle_until, max(start_time) OVER ())) - epoch_us(start_time) AS micros,
        sum(count(*)) OVER in_order AS so_far
    FROM departures
    GROUP BY station_name, start_time
    WINDOW in_order AS (PARTITION BY station_name ORDER BY start_time)
)
SELECT
    station_name,
    idle_from,
    idle_until,
    micros / 36e8 AS idle_hours,
    (so_far - lag(so_far, 1, 0) OVER (PARTITION BY station_name ORDER BY idle_from))::BIGINT
        AS departures_before
FROM moments
WHERE micros > 24 * 3600000000
