-- uses: station_days_weather
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (station_name, date))::DOUBLE FROM station_days_weather
    UNION ALL BY NAME
    SELECT NULL AS departure_count
)
SELECT
    column_name,
    count(value) AS value_count,
    avg(value) AS mean,
    stddev_samp(value) AS stddev,
    min(value) AS min,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
