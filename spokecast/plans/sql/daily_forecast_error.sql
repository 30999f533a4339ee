-- uses: forecast_residuals
SELECT *, predicted - actual AS error, 100 * (predicted - actual) / actual AS error_pct
FROM (
    SELECT
        model_name,
        date,
        count(*) AS station_count,
        sum(departure_count)::BIGINT AS actual,
        sum(predicted_departure_count) AS predicted
    FROM forecast_residuals
    GROUP BY ALL
)
