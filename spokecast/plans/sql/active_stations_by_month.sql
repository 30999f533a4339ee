-- uses: station_days
SELECT
    *,
    count(DISTINCT station_name) OVER (PARTITION BY year(date), month(date))
        AS active_stations_this_month
FROM station_days
