-- The attributes of every date with departures.
-- uses: departures
SELECT
    date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    day(date)::INT AS day,
    (isodow(date) - 1)::INT AS day_of_week,
    dayname(date) AS day_name,
    (isodow(date) > 5)::INT AS is_weekend,
    CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month <= 5 THEN 'Spring'
         WHEN month <= 8 THEN 'Summer' ELSE 'Fall' END AS season
FROM (SELECT DISTINCT date FROM departures)
