-- The typed trips of the readable files, with the columns their header has and any fault.
-- uses: trip_file_fields, known_columns
WITH typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
             THEN TRY_CAST(value AS TIMESTAMP) END AS as_time,
        CASE WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST(value AS DOUBLE))
             THEN TRY_CAST(value AS DOUBLE) END AS as_number
    FROM trip_file_fields
    JOIN known_columns USING (name)
    QUALIFY field_no = min(field_no) OVER (PARTITION BY source_file, col)
), wide AS (
    SELECT
        source_file,
        line_no,
        max(value) FILTER (col = 'ride_id') AS ride_id,
        max(value) FILTER (col = 'bike_type') AS bike_type,
        max(as_time) FILTER (col = 'start_time') AS start_time,
        max(as_time) FILTER (col = 'end_time') AS end_time,
        max(as_number) FILTER (col = 'duration') AS duration,
        max(value) FILTER (col = 'start_station_id') AS start_station_id,
        max(value) FILTER (col = 'start_station_name') AS start_station_name,
        max(as_number) FILTER (col = 'start_lat') AS start_lat,
        max(as_number) FILTER (col = 'start_lng') AS start_lng,
        max(value) FILTER (col = 'end_station_id') AS end_station_id,
        max(value) FILTER (col = 'end_station_name') AS end_station_name,
        max(as_number) FILTER (col = 'end_lat') AS end_lat,
        max(as_number) FILTER (col = 'end_lng') AS end_lng,
        max(value) FILTER (col = 'user_type') AS user_type,
        max(value) FILTER (col = 'bike_id') AS bike_id,
        max(as_number) FILTER (col = 'birth_year') AS birth_year,
        max(as_number) FILTER (col = 'gender') AS gender,
        max(value) FILTER (col = 'postal_code') AS postal_code,
        list(col) AS present,
        count(value) FILTER (col = 'duration') AS stated
    FROM typed
    RIGHT JOIN (SELECT DISTINCT source_file, line_no FROM trip_file_fields)
        USING (source_file, line_no)
    GROUP BY source_file, line_no
), timed AS (
    SELECT * EXCLUDE (stated) REPLACE (
        CASE WHEN sum(stated) OVER (PARTITION BY source_file) > 0 THEN duration
             ELSE (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END AS duration)
    FROM wide
)
SELECT
    *,
    CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'missing_time'
         WHEN (duration > 0 AND duration < 86400) IS NOT TRUE THEN 'invalid_duration'
         WHEN list_has_all(present, ['start_lat', 'start_lng', 'end_lat', 'end_lng'])
          AND (start_lat BETWEEN 42.2e0 AND 42.5e0 AND start_lng BETWEEN -71.2e0 AND -70.9e0
           AND end_lat BETWEEN 42.2e0 AND 42.5e0 AND end_lng BETWEEN -71.2e0 AND -70.9e0)
              IS NOT TRUE THEN 'invalid_coordinates' END AS fault
FROM timed
