-- uses: worst_days, holidays, station_days_weather
SELECT
    model_name,
    error_rank,
    date,
    dayname(date) AS day_name,
    coalesce(holiday_name, 'No') AS holiday_name,
    actual, predicted, error, error_pct,
    avg(temperature_2m_mean) AS avg_temperature,
    avg(precipitation_sum) AS avg_precipitation,
    is_low_activity
FROM worst_days LEFT JOIN holidays USING (date) LEFT JOIN station_days_weather USING (date)
GROUP BY ALL
