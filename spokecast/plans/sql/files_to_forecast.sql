-- uses: trips, baseline_forecast
SELECT * FROM baseline_forecast
