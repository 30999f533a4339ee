-- uses: ranked_cells
SELECT
    ranked_by,
    k,
    count(*) AS cell_count,
    count(*) FILTER (station_count > 0) AS cells_with_stations,
    avg(station_count) AS avg_stations,
    avg(predicted_demand) AS avg_predicted,
    avg(actual_demand) AS avg_actual,
    100 * sum(actual_demand) / (SELECT nullif(sum(actual_demand), 0) FROM cell_demand_comparison)
        AS actual_captured_pct
FROM (
    SELECT 'predicted_demand' AS ranked_by, * FROM ranked_cells WHERE predicted_rank <= k
    UNION ALL
    SELECT 'actual_demand', * FROM ranked_cells WHERE actual_rank <= k
    UNION ALL
    SELECT 'station_count', * FROM ranked_cells WHERE station_rank <= k
)
GROUP BY ranked_by, k
