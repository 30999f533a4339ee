-- uses: station_days
SELECT
    model_name,
    date,
    count(*) AS forecast_stations,
    count(*) - count(departure_count) AS silent_stations,
    coalesce(sum(departure_count), 0)::BIGINT AS actual,
    sum(predicted_departures) AS predicted,
    predicted - actual AS shortfall,
    5 * actual < 4 * predicted AS is_below_forecast
FROM (SELECT DISTINCT *, forecast_date AS date FROM station_forecasts)
LEFT JOIN station_days USING (station_name, date)
WHERE isfinite(predicted_departures)
GROUP BY model_name, date
