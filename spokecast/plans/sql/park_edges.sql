-- The edges of every park ring, from (x1, y1) to (x2, y2) in degrees. Ring 1 is the outer one.
WITH pieces AS (
    SELECT poi_id, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS piece
    FROM pois
    WHERE tags['leisure'] = 'park'
), rings AS (
    SELECT poi_id, piece, unnest(rings) AS vertices, generate_subscripts(rings, 1) AS ring
    FROM pieces
), vertices AS (
    SELECT poi_id, piece, ring, unnest(vertices) AS v, generate_subscripts(vertices, 1) AS place
    FROM rings
)
SELECT
    poi_id,
    piece,
    ring,
    v.lon AS x1,
    v.lat AS y1,
    coalesce(lead(v.lon) OVER along, first(v.lon) OVER along) AS x2,
    coalesce(lead(v.lat) OVER along, first(v.lat) OVER along) AS y2
FROM vertices
WHERE isfinite(v.lon) AND isfinite(v.lat)
WINDOW along AS (PARTITION BY poi_id, piece, ring ORDER BY place)
