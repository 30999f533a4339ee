-- uses: baseline_predictions
SELECT
    baseline_years.*,
    count(prediction) AS valid_records,
    count(date) - count(prediction) AS skipped_records,
    avg(abs(prediction - departure_count)) AS mae,
    sqrt(avg(pow(prediction - departure_count, 2))) AS rmse,
    100 * sum(prediction - departure_count) / sum(departure_count) FILTER (prediction IS NOT NULL)
        AS total_error_pct
FROM baseline_years LEFT JOIN baseline_predictions USING (test_year)
GROUP BY ALL
