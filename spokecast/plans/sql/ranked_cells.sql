-- Every compared cell with its three ranks, once per list length.
-- uses: cell_demand_comparison
SELECT *
FROM (VALUES (20), (100)) AS lengths (k), (
    SELECT
        *,
        (row_number() OVER (ORDER BY predicted_demand DESC, cell_id))::INT AS predicted_rank,
        (row_number() OVER (ORDER BY round(actual_demand, 6) DESC, cell_id))::INT AS actual_rank,
        (row_number() OVER (ORDER BY station_count DESC, cell_id))::INT AS station_rank
    FROM cell_demand_comparison
)
