-- Each model's six most overestimated dates.
-- uses: daily_forecast_error
SELECT
    *,
    (row_number() OVER (model ORDER BY round(error, 6) DESC, date))::INT AS error_rank,
    5 * actual * count(*) OVER model < 4 * sum(actual) OVER model AS is_low_activity
FROM daily_forecast_error
WINDOW model AS (PARTITION BY model_name)
QUALIFY error_rank <= 6
