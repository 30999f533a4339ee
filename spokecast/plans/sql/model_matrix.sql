-- uses: demand_features_poi
SELECT
    station_name,
    date,
    CASE WHEN year = 2024 THEN 'test' ELSE 'train' END AS split,
    departure_count, latitude, longitude, month, day, day_of_week, nearby_avg_popularity,
    list_position(['Spring', 'Summer', 'Fall', 'Winter'], season) - 1 AS season,
    is_weekend,
    is_holiday,
    COLUMNS('^nearby_.*_count$'),
    nearby_parks_area_sqm,
    coalesce(temperature_2m_max, median(temperature_2m_max) FILTER (year < 2024) OVER ())
        AS temperature_2m_max,
    coalesce(temperature_2m_min, median(temperature_2m_min) FILTER (year < 2024) OVER ())
        AS temperature_2m_min,
    coalesce(temperature_2m_mean, median(temperature_2m_mean) FILTER (year < 2024) OVER ())
        AS temperature_2m_mean,
    coalesce(precipitation_sum, median(precipitation_sum) FILTER (year < 2024) OVER ())
        AS precipitation_sum,
    coalesce(rain_sum, median(rain_sum) FILTER (year < 2024) OVER ())
        AS rain_sum,
    coalesce(snowfall_sum, median(snowfall_sum) FILTER (year < 2024) OVER ())
        AS snowfall_sum,
    coalesce(precipitation_hours, median(precipitation_hours) FILTER (year < 2024) OVER ())
        AS precipitation_hours,
    coalesce(windspeed_10m_max, median(windspeed_10m_max) FILTER (year < 2024) OVER ())
        AS windspeed_10m_max,
    coalesce(windgusts_10m_max, median(windgusts_10m_max) FILTER (year < 2024) OVER ())
        AS windgusts_10m_max
FROM demand_features_poi
WHERE year BETWEEN 2015 AND 2024 AND year <> 2020
