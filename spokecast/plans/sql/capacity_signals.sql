-- uses: worst_days, typical_hourly_profile
WITH hours AS (
    SELECT
        date,
        hour,
        is_weekend,
        count(*) AS n,
        row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, hour) AS place
    FROM departures JOIN calendar USING (date)
    GROUP BY date, hour, is_weekend
)
SELECT
    model_name,
    date,
    arg_min(hour, place) AS peak_hour,
    max(n) AS peak_departures,
    coalesce(list(hour ORDER BY hour)
                 FILTER (hour IN (8, 9, 17, 18) AND 10 * n * day_count < 7 * total_departures),
             []) AS weak_hours,
    count(*) >= 3 AND stddev_pop(n) FILTER (place <= 3) < 0.05 * avg(n) FILTER (place <= 3)
        AS is_flat_peak,
    len(weak_hours) > 0 OR is_flat_peak AS has_warning
FROM worst_days JOIN hours USING (date) LEFT JOIN typical_hourly_profile USING (is_weekend, hour)
GROUP BY model_name, date
