-- uses: forecast_metrics
WITH scores AS (
    SELECT model_name, metric, value
    FROM forecast_metrics UNPIVOT INCLUDE NULLS (
        value FOR metric IN (mae, rmse, r2, mape, mpe, total_error_pct, overall_accuracy))
)
SELECT
    a.model_name AS base_model,
    b.model_name AS other_model,
    metric,
    a.value AS base_value,
    b.value AS other_value,
    100 * CASE WHEN metric IN ('r2', 'overall_accuracy') THEN b.value - a.value
               WHEN metric IN ('mpe', 'total_error_pct') THEN abs(a.value) - abs(b.value)
               ELSE a.value - b.value END / nullif(abs(a.value), 0) AS gain_pct
FROM scores a JOIN scores b USING (metric)
WHERE a.model_name <> b.model_name
