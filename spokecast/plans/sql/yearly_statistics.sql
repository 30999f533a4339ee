WITH years AS (
    SELECT
        year(start_time)::INT AS year,
        count(*) AS total_departures,
        count(DISTINCT start_station_name) AS active_stations,
        lag(total_departures) OVER (ORDER BY year) AS previous
    FROM trips
    WHERE start_time IS NOT NULL
    GROUP BY year
)
SELECT
    * EXCLUDE (previous),
    100 * (total_departures - previous) / previous AS growth_pct,
    coalesce(
        printf('%+.1f%%', round_even(1000 * (total_departures - previous) / previous, 0) / 10),
        '-') AS growth_rate,
    round_even(total_departures / nullif(active_stations, 0), 0)::BIGINT
        AS avg_departures_per_station
FROM years
