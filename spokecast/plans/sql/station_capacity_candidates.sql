-- uses: forecast_residuals
SELECT
    model_name,
    station_name,
    count(*) AS scored_days,
    count(*) FILTER (predicted_departure_count > departure_count) AS days_overestimated,
    100 * days_overestimated / scored_days AS overestimated_pct,
    sum(departure_count)::BIGINT AS actual,
    coalesce(sum(error) FILTER (predicted_departure_count > departure_count), 0) AS unmet_demand,
    row_number() OVER (PARTITION BY model_name ORDER BY round(unmet_demand, 6) DESC, station_name)
        AS candidate_rank
FROM forecast_residuals
GROUP BY model_name, station_name
