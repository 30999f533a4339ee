-- uses: baseline_predictions
SELECT
    station_name,
    date,
    departure_count,
    coalesce(prediction, 0) AS predicted_departure_count,
    prediction IS NOT NULL AS is_valid,
    prediction - departure_count AS error,
    abs(error) AS absolute_error,
    100 * error / departure_count AS percentage_error
FROM baseline_predictions
WHERE test_year = 2024
