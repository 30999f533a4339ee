-- uses: calendar
SELECT
    is_weekend,
    hour,
    count(*) AS total_departures,
    day_count,
    count(*) / day_count AS avg_departures
FROM departures
JOIN (
    SELECT *, count(*) OVER (PARTITION BY is_weekend) AS day_count FROM calendar WHERE year = 2024
) USING (date)
GROUP BY is_weekend, hour, day_count
