-- uses: forecast_residuals
SELECT
    model_name,
    avg(departure_count) AS actual_mean,
    avg(predicted_departure_count) AS predicted_mean,
    stddev_pop(departure_count) AS actual_stddev,
    stddev_pop(predicted_departure_count) AS predicted_stddev,
    min(departure_count) AS actual_min,
    min(predicted_departure_count) AS predicted_min,
    max(departure_count) AS actual_max,
    max(predicted_departure_count) AS predicted_max,
    median(departure_count) AS actual_median,
    median(predicted_departure_count) AS predicted_median
FROM forecast_residuals
GROUP BY model_name
