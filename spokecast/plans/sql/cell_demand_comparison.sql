-- uses: station_demand
WITH cells AS (
    SELECT * FROM cell_forecasts WHERE isfinite(predicted_demand)
), placed AS (
    SELECT station_name, demand, min(cell_id) AS cell_id
    FROM station_demand
    JOIN cells
        ON latitude >= lat_min AND latitude < lat_max
        AND longitude >= lon_min AND longitude < lon_max
    GROUP BY ALL
), compared AS (
    SELECT
        cell_id,
        (lat_min + lat_max) / 2 AS center_lat,
        (lon_min + lon_max) / 2 AS center_lon,
        predicted_demand,
        coalesce(sum(demand), 0) AS actual_demand,
        count(station_name) AS station_count
    FROM cells LEFT JOIN placed USING (cell_id)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN predicted_demand > 60 THEN 'Very High' WHEN predicted_demand > 40 THEN 'High'
         WHEN predicted_demand > 25 THEN 'Medium' WHEN predicted_demand > 15 THEN 'Low'
         WHEN predicted_demand > 0 THEN 'Very Low' END AS demand_tier,
    CASE WHEN predicted_demand > 0
         THEN 5 + 20 * predicted_demand / max(predicted_demand) OVER () END AS marker_size
FROM compared
