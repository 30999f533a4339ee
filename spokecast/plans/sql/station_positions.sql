-- The median start position of each station.
-- uses: departures
SELECT
    station_name,
    (lats[(n + 1) // 2] + lats[n // 2 + 1]) / 2 AS latitude,
    (lngs[(n + 1) // 2] + lngs[n // 2 + 1]) / 2 AS longitude
FROM (
    SELECT
        station_name,
        count(*) AS n,
        list_sort(list(start_lat)) AS lats,
        list_sort(list(start_lng)) AS lngs
    FROM departures
    WHERE in_area
    GROUP BY station_name
)
