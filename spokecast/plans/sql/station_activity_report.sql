-- uses: station_history
WITH ranked AS (
    SELECT
        station_name,
        total_departures AS n,
        row_number() OVER busiest AS place,
        sum(total_departures) OVER busiest * 5 >= sum(total_departures) OVER () * 4 AS reaches_80
    FROM station_history
    WINDOW busiest AS (ORDER BY total_departures DESC, station_name)
), years AS (
    SELECT year(date) AS year, count(DISTINCT station_name) AS names FROM station_days GROUP BY ALL
), totals AS (
    SELECT
        count(*) AS station_count,
        sum(n)::BIGINT AS total_departures,
        avg(n) AS mean_total,
        median(n) AS median_total,
        max(n) AS max_total,
        min(n) AS min_total,
        arg_min(station_name, place) AS busiest_station,
        100 * sum(n) FILTER (place <= 10) / sum(n) AS top10_pct,
        100 * sum(n) FILTER (place <= 20) / sum(n) AS top20_pct,
        min(place) FILTER (reaches_80) AS stations_for_80,
        100 * stations_for_80 / station_count AS stations_for_80_pct,
        (SELECT arg_min(names, year) FROM years) AS first_year_stations,
        (SELECT arg_max(names, year) FROM years) AS last_year_stations
    FROM ranked
)
SELECT
    *, 100 * (last_year_stations - first_year_stations) / first_year_stations AS station_growth_pct
FROM totals
