SELECT
    *,
    CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'missing_time'
         WHEN (duration > 0 AND duration < 86400) IS NOT TRUE THEN 'invalid_duration'
         WHEN (start_lat BETWEEN 42.2e0 AND 42.5e0 AND start_lng BETWEEN -71.2e0 AND -70.9e0
           AND end_lat BETWEEN 42.2e0 AND 42.5e0 AND end_lng BETWEEN -71.2e0 AND -70.9e0)
              IS NOT TRUE THEN 'invalid_coordinates' END AS reject_reason
FROM trips
WHERE reject_reason IS NOT NULL
