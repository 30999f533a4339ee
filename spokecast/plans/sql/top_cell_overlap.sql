-- uses: ranked_cells
SELECT
    k, cell_id, predicted_rank, station_rank, predicted_demand, actual_demand, station_count,
    actual_demand / nullif(predicted_demand, 0) AS actual_to_predicted,
    100 * count(*) OVER (PARTITION BY k) / k AS overlap_pct
FROM ranked_cells
WHERE predicted_rank <= k AND station_rank <= k
