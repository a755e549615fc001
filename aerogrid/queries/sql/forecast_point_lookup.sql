SELECT start_date, forecast_time, constituent_type, constituent_value
FROM live_forecast WHERE latitude = 56.05 AND longitude = 10.05
