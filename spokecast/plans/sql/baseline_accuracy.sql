-- uses: baseline_forecast
SELECT
    count(*) AS valid_records,
    (SELECT count(*) FROM baseline_forecast WHERE NOT is_valid) AS skipped_records,
    sum(departure_count)::BIGINT AS total_actual,
    sum(predicted_departure_count) AS total_predicted,
    sum(error) AS total_error,
    100 * total_error / total_actual AS total_error_pct,
    sum(absolute_error) AS total_absolute_error,
    sum(error * error) AS total_squared_error,
    100 * (1 - total_absolute_error / total_actual) AS overall_accuracy,
    avg(absolute_error) AS mae,
    sqrt(avg(error * error)) AS rmse,
    1 - total_squared_error / nullif(regr_sxx(departure_count, departure_count), 0) AS r2,
    avg(abs(percentage_error)) AS mape,
    avg(percentage_error) AS mpe,
    median(absolute_error) AS median_ae,
    avg(departure_count) AS actual_mean,
    avg(predicted_departure_count) AS predicted_mean
FROM baseline_forecast
WHERE is_valid
