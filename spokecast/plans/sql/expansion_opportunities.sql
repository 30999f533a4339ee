-- uses: cell_demand_comparison
SELECT
    cell_id, center_lat, center_lon, predicted_demand, threshold,
    row_number() OVER (ORDER BY predicted_demand DESC, cell_id) AS opportunity_rank
FROM cell_demand_comparison, (
    SELECT low + (high - low) * (spot - floor(spot)) AS threshold
    FROM (
        SELECT
            0.75e0 * (count(*) - 1) AS spot,
            list_sort(list(predicted_demand))[floor(spot)::INT + 1] AS low,
            list_sort(list(predicted_demand))[ceil(spot)::INT + 1] AS high
        FROM cell_demand_comparison
    )
)
WHERE station_count = 0 AND predicted_demand > threshold
