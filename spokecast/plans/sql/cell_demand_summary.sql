-- uses: cell_demand_comparison
SELECT
    count(*) AS cell_count,
    count(*) FILTER (station_count > 0) AS cells_with_stations,
    sum(predicted_demand) AS total_predicted,
    min(predicted_demand) AS min_predicted,
    max(predicted_demand) AS max_predicted,
    avg(predicted_demand) AS mean_predicted,
    median(predicted_demand) AS median_predicted,
    sum(actual_demand) AS total_actual,
    min(actual_demand) AS min_actual,
    max(actual_demand) AS max_actual,
    total_predicted / nullif(total_actual, 0) AS predicted_to_actual
FROM cell_demand_comparison
