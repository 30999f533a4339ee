-- uses: park_edges
WITH rings AS (
    SELECT
        poi_id,
        piece,
        ring,
        abs(sum(6371009 * radians(x2 - x1) * cos(radians((lat_min + lat_max) / 2))
                * 6371009 * radians((y1 - lat_min) + (y2 - lat_min)) / 2)) AS area
    FROM park_edges JOIN pois USING (poi_id)
    WHERE isfinite(lat_min + lat_max + lon_min + lon_max)
    GROUP BY ALL
), pieces AS (
    SELECT poi_id, greatest(0, sum(CASE WHEN ring = 1 THEN area ELSE -area END)) AS area
    FROM rings
    GROUP BY poi_id, piece
)
SELECT poi_id, coalesce(sum(area), 0) AS area_sqm
FROM pois LEFT JOIN pieces USING (poi_id)
WHERE tags['leisure'] = 'park'
GROUP BY poi_id
