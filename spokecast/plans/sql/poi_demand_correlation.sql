-- uses: station_profiles
SELECT
    feature,
    count(value) AS station_count,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT avg_departures) > 1
         THEN corr(value, avg_departures) END AS correlation
FROM (VALUES ('total_poi'), ('subway'), ('restaurants'), ('universities')) AS features (feature)
LEFT JOIN (
    FROM station_profiles
    UNPIVOT (value FOR feature IN (total_poi, subway, restaurants, universities))
) USING (feature)
GROUP BY feature
