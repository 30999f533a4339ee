-- The winning reading of every station and date.
WITH answers AS (
    SELECT
        * EXCLUDE (payload),
        json_extract_string(payload, '$.daily.time[*]') AS times,
        json_extract_string(payload, '$.daily.temperature_2m_max[*]') AS temperature_2m_max,
        json_extract_string(payload, '$.daily.temperature_2m_min[*]') AS temperature_2m_min,
        json_extract_string(payload, '$.daily.temperature_2m_mean[*]') AS temperature_2m_mean,
        json_extract_string(payload, '$.daily.precipitation_sum[*]') AS precipitation_sum,
        json_extract_string(payload, '$.daily.rain_sum[*]') AS rain_sum,
        json_extract_string(payload, '$.daily.snowfall_sum[*]') AS snowfall_sum,
        json_extract_string(payload, '$.daily.precipitation_hours[*]') AS precipitation_hours,
        json_extract_string(payload, '$.daily.windspeed_10m_max[*]') AS windspeed_10m_max,
        json_extract_string(payload, '$.daily.windgusts_10m_max[*]') AS windgusts_10m_max
    FROM (
        SELECT * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload)
        FROM weather_payloads
    )
), readings AS (
    SELECT
        station_name,
        unnest(times) AS day_text,
        generate_subscripts(times, 1) AS place,
        request_id,
        fetched_at,
        TRY_CAST(unnest(temperature_2m_max) AS DOUBLE) AS temperature_2m_max,
        TRY_CAST(unnest(temperature_2m_min) AS DOUBLE) AS temperature_2m_min,
        TRY_CAST(unnest(temperature_2m_mean) AS DOUBLE) AS temperature_2m_mean,
        TRY_CAST(unnest(precipitation_sum) AS DOUBLE) AS precipitation_sum,
        TRY_CAST(unnest(rain_sum) AS DOUBLE) AS rain_sum,
        TRY_CAST(unnest(snowfall_sum) AS DOUBLE) AS snowfall_sum,
        TRY_CAST(unnest(precipitation_hours) AS DOUBLE) AS precipitation_hours,
        TRY_CAST(unnest(windspeed_10m_max) AS DOUBLE) AS windspeed_10m_max,
        TRY_CAST(unnest(windgusts_10m_max) AS DOUBLE) AS windgusts_10m_max
    FROM answers
)
SELECT station_name, TRY_CAST(day_text AS DATE) AS date, * EXCLUDE (station_name, day_text, place)
FROM readings
WHERE regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_name, date ORDER BY fetched_at DESC, request_id DESC, place DESC) = 1
