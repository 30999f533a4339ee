-- Each test year's growth rate and estimated total.
-- uses: station_days
SELECT
    test_year,
    (latest - earliest) / nullif(earliest, 0) / (test_year - 2016) AS growth_rate,
    latest * (1 + growth_rate) AS estimated_total
FROM (
    SELECT
        test_year,
        (SELECT count(*) FROM departures WHERE year(date) = 2015) AS earliest,
        (SELECT count(*) FROM departures WHERE year(date) = test_year - 1) AS latest
    FROM unnest([2017, 2018, 2019, 2022, 2023, 2024]) AS years (test_year)
)
