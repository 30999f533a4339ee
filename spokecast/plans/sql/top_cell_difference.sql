-- uses: ranked_cells
SELECT
    k,
    side,
    count(cell_id) AS cell_count,
    count(*) FILTER (station_count > 0) AS cells_with_stations,
    avg(station_count) AS avg_stations,
    avg(predicted_demand) AS avg_predicted,
    avg(actual_demand) AS avg_actual,
    avg_actual / nullif(avg_predicted, 0) AS actual_to_predicted
FROM (VALUES (20, 'predicted_only'), (20, 'stations_only'),
             (100, 'predicted_only'), (100, 'stations_only')) AS sides (k, side)
LEFT JOIN (
    SELECT 'predicted_only' AS side, * FROM ranked_cells
    WHERE predicted_rank <= k AND station_rank > k
    UNION ALL
    SELECT 'stations_only', * FROM ranked_cells WHERE predicted_rank > k AND station_rank <= k
) USING (k, side)
GROUP BY k, side
