-- uses: weekday_profile, monthly_profile
SELECT
    count(*) AS station_days,
    coalesce(sum(departure_count), 0)::BIGINT AS total_departures,
    min(date) AS first_date,
    max(date) AS last_date,
    avg(departure_count) AS overall_avg,
    avg(departure_count) FILTER (isodow(date) <= 5) AS weekday_avg,
    avg(departure_count) FILTER (isodow(date) > 5) AS weekend_avg,
    weekday_avg / weekend_avg AS weekday_weekend_ratio,
    (SELECT day_name FROM weekday_profile ORDER BY avg_departures DESC, day_of_week LIMIT 1)
        AS busiest_day,
    (SELECT day_name FROM weekday_profile ORDER BY avg_departures, day_of_week LIMIT 1)
        AS quietest_day,
    (SELECT month FROM monthly_profile m WHERE m.weekday_avg IS NOT NULL
     ORDER BY m.weekday_avg DESC, month LIMIT 1) AS busiest_weekday_month,
    (SELECT month FROM monthly_profile m WHERE m.weekend_avg IS NOT NULL
     ORDER BY m.weekend_avg DESC, month LIMIT 1) AS busiest_weekend_month
FROM station_days
