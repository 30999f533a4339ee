-- uses: station_history
WITH bins AS (
    SELECT
        (row_number() OVER rising - 1)::INT AS bin_index,
        label || coalesce('-' || lead(label) OVER rising, '+') AS bin_label,
        edge,
        lead(edge) OVER rising AS next_edge
    FROM (VALUES (0, '0'), (10000, '10K'), (50000, '50K'), (100000, '100K'),
                 (200000, '200K'), (500000, '500K'), (1000000, '1M')) AS edges (edge, label)
    WHERE edge <= 100000 OR edge < (SELECT max(total_departures) FROM station_history)
    WINDOW rising AS (ORDER BY edge)
)
SELECT bin_index, bin_label, count(station_name) AS station_count
FROM bins
LEFT JOIN station_history
    ON total_departures > edge AND total_departures <= coalesce(next_edge, total_departures)
GROUP BY ALL
