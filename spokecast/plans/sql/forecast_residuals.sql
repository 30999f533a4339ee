-- uses: station_days
SELECT
    model_name,
    station_name,
    date,
    departure_count,
    predicted_departures AS predicted_departure_count,
    predicted_departures - departure_count AS error,
    abs(error) AS absolute_error,
    100 * error / departure_count AS percentage_error
FROM (SELECT DISTINCT *, forecast_date AS date FROM station_forecasts)
JOIN station_days USING (station_name, date)
WHERE isfinite(predicted_departures)
