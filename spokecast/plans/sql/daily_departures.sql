-- uses: calendar
SELECT station_name, calendar.*, departure_count
FROM (
    SELECT station_name, date, count(*) AS departure_count
    FROM departures
    GROUP BY
        station_name,
        date,
        CASE WHEN NOT isnan(start_lat) THEN round_even(start_lat * 1000, 0) END,
        CASE WHEN NOT isnan(start_lng) THEN round_even(start_lng * 1000, 0) END
)
JOIN calendar USING (date)
