-- uses: newest_weather
SELECT * FROM newest_weather
