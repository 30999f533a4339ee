-- uses: siting_grid, station_days_weather
SELECT *
FROM siting_grid, (
    SELECT
        DATE '2024-07-15' AS date, 2024 AS year, 7 AS month, 15 AS day, 0 AS day_of_week,
        'Monday' AS day_name, 0 AS is_weekend, 'Summer' AS season, 0 AS is_holiday,
        if(count(*) = 0, 28, avg(temperature_2m_max)) AS temperature_2m_max,
        if(count(*) = 0, 20, avg(temperature_2m_min)) AS temperature_2m_min,
        if(count(*) = 0, 24, avg(temperature_2m_mean)) AS temperature_2m_mean,
        if(count(*) = 0, 0, avg(precipitation_sum)) AS precipitation_sum,
        if(count(*) = 0, 0, avg(rain_sum)) AS rain_sum,
        if(count(*) = 0, 0, avg(snowfall_sum)) AS snowfall_sum,
        if(count(*) = 0, 0, avg(precipitation_hours)) AS precipitation_hours,
        if(count(*) = 0, 15, avg(windspeed_10m_max)) AS windspeed_10m_max,
        if(count(*) = 0, 25, avg(windgusts_10m_max)) AS windgusts_10m_max
    FROM station_days_weather w
    WHERE w.date = DATE '2024-07-15'
)
