SELECT run_id, constituent_type, lat, lon, constituent_value, forecast_time, start_date
FROM message_cells
