-- The holidays among the dates with departures.
-- uses: calendar
SELECT
    date,
    CASE WHEN month = 1 AND day = 1 THEN 'New Year''s Day'
         WHEN month = 1 AND day_name = 'Monday' AND nth = 3 THEN 'Martin Luther King Jr. Day'
         WHEN month = 2 AND day_name = 'Monday' AND nth = 3 THEN 'Presidents'' Day'
         WHEN month = 5 AND day_name = 'Monday' AND month(date + 7) = 6 THEN 'Memorial Day'
         WHEN month = 7 AND day = 4 THEN 'Independence Day'
         WHEN month = 9 AND day_name = 'Monday' AND nth = 1 THEN 'Labor Day'
         WHEN month = 10 AND day_name = 'Monday' AND nth = 2 THEN 'Columbus Day'
         WHEN month = 11 AND day = 11 THEN 'Veterans Day'
         WHEN month = 11 AND day_name = 'Thursday' AND nth = 4 THEN 'Thanksgiving Day'
         WHEN month = 12 AND day = 25 THEN 'Christmas Day' END AS holiday_name
FROM (SELECT *, ceil(day / 7) AS nth FROM calendar)
WHERE holiday_name IS NOT NULL
