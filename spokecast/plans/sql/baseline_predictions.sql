-- The station-days of every test year, with a prediction where they are valid.
-- uses: baseline_years
WITH shares AS (
    SELECT
        year(d.date) AS test_year, d.*, coalesce(sum(past.departure_count), 0)::BIGINT AS history
    FROM station_days d
    LEFT JOIN (SELECT * FROM station_days WHERE year(date) <> 2020) past
        ON past.station_name = d.station_name
        AND strftime(past.date, '%m-%d') = strftime(d.date, '%m-%d')
        AND past.date < d.date
    GROUP BY ALL
)
SELECT
    shares.* EXCLUDE (history),
    CASE WHEN history > 0 AND estimated_total > 0
         THEN estimated_total * history / sum(history) OVER (PARTITION BY test_year)
         END AS prediction
FROM shares JOIN baseline_years USING (test_year)
