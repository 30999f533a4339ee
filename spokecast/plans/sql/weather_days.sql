-- uses: newest_weather
SELECT * EXCLUDE (fetched_at) FROM newest_weather
