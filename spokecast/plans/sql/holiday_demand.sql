-- uses: holidays
WITH totals AS (
    SELECT date, holiday_name, count(*) AS departure_count
    FROM departures LEFT JOIN holidays USING (date)
    GROUP BY ALL
)
SELECT
    h.*,
    avg(o.departure_count) AS ordinary_avg,
    h.departure_count / avg(o.departure_count) AS demand_ratio
FROM totals h
LEFT JOIN (SELECT * FROM totals WHERE holiday_name IS NULL) o ON last_day(o.date) = last_day(h.date)
WHERE h.holiday_name IS NOT NULL
GROUP BY h.date, h.holiday_name, h.departure_count
