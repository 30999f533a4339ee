-- uses: station_history
SELECT 'old' AS cohort, count(*) AS station_count, avg(avg_departures) AS avg_departures
FROM station_history WHERE years_active > 7
UNION ALL
SELECT 'new', count(*), avg(avg_departures) FROM station_history WHERE years_active < 3
