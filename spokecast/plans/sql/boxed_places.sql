-- Each place with a usable bounding box, once per category.
-- uses: poi_categories, park_areas
SELECT poi_id, category, area_sqm, lat_min, lat_max, lon_min, lon_max
FROM pois JOIN poi_categories USING (poi_id) LEFT JOIN park_areas USING (poi_id)
WHERE isfinite(lat_min + lat_max + lon_min + lon_max) AND lat_min <= lat_max AND lon_min <= lon_max
