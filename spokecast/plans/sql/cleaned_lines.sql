-- The cleaned trips, each with the number of its line.
-- uses: trip_file_rows
WITH harmonized AS (
    SELECT * REPLACE (
        regexp_replace(start_station_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            AS start_station_name,
        regexp_replace(end_station_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            AS end_station_name,
        CASE WHEN user_type IN ('Subscriber', 'subscriber', 'Member') THEN 'member'
             WHEN user_type IN ('Customer', 'customer', 'Casual') THEN 'casual'
             ELSE user_type END AS user_type)
    FROM trip_file_rows
    WHERE fault IS NULL
)
SELECT
    * EXCLUDE (present, fault),
    year(start_time)::INT AS year,
    month(start_time)::INT AS month,
    day(start_time)::INT AS day,
    hour(start_time)::INT AS hour,
    (isodow(start_time) - 1)::INT AS day_of_week,
    (isodow(start_time) > 5)::INT AS is_weekend,
    CASE WHEN list_has_all(present, ['start_station_name', 'start_lat', 'start_lng'])
         THEN concat_ws('_',
             coalesce(start_station_name, 'unknown'),
             coalesce((round_even(start_lat * 1000, 0) / 1000)::VARCHAR, 'nan'),
             coalesce((round_even(start_lng * 1000, 0) / 1000)::VARCHAR, 'nan'))
         END AS start_station_key,
    CASE WHEN list_has_all(present, ['end_station_name', 'end_lat', 'end_lng'])
         THEN concat_ws('_',
             coalesce(end_station_name, 'unknown'),
             coalesce((round_even(end_lat * 1000, 0) / 1000)::VARCHAR, 'nan'),
             coalesce((round_even(end_lng * 1000, 0) / 1000)::VARCHAR, 'nan'))
         END AS end_station_key
FROM harmonized
