-- uses: demand_features
SELECT
    count(*) AS row_count,
    count(temperature_2m_mean) AS rows_with_weather,
    row_count - rows_with_weather AS rows_without_weather,
    count(*) FILTER (is_holiday = 1) AS holiday_rows,
    count(*) FILTER (is_weekend = 1) AS weekend_rows,
    100 * holiday_rows / nullif(row_count, 0) AS holiday_pct,
    100 * weekend_rows / nullif(row_count, 0) AS weekend_pct,
    min(nearby_avg_popularity) AS min_popularity,
    avg(nearby_avg_popularity) AS mean_popularity,
    max(nearby_avg_popularity) AS max_popularity
FROM demand_features
