SELECT run_id, start_date, constituent_type, latitude, longitude, constituent_value, forecast_time
FROM message_cells
WHERE run_id = (SELECT run_id FROM passing_deliveries ORDER BY newest_start DESC, run_id DESC LIMIT 1)
