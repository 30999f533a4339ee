-- uses: expansion_opportunities
WITH RECURSIVE walk AS (
    SELECT 1 AS pick_order, list(c ORDER BY opportunity_rank) AS remaining
    FROM expansion_opportunities c
    UNION ALL
    SELECT
        pick_order + 1,
        [c FOR c IN remaining IF 2 * 6371 * asin(sqrt(
            pow(sin(radians(c.center_lat - site.center_lat) / 2), 2)
            + cos(radians(site.center_lat)) * cos(radians(c.center_lat))
              * pow(sin(radians(c.center_lon - site.center_lon) / 2), 2))) > 1]
    FROM (SELECT *, remaining[1] AS site FROM walk)
    WHERE pick_order < 20
)
SELECT pick_order, site.cell_id, site.center_lat, site.center_lon, site.predicted_demand
FROM (SELECT pick_order, remaining[1] AS site FROM walk WHERE len(remaining) > 0)
