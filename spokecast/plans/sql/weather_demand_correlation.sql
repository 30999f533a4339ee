-- uses: station_days_weather
SELECT
    station_name,
    weather_column,
    count(value) AS day_count,
    CASE WHEN count(DISTINCT value) > 1
          AND count(DISTINCT departure_count) FILTER (value IS NOT NULL) > 1
         THEN round(corr(value, departure_count), 6) END AS correlation
FROM station_days_weather UNPIVOT INCLUDE NULLS (
    value FOR weather_column IN (temperature_2m_mean, precipitation_sum, windspeed_10m_max))
GROUP BY station_name, weather_column
