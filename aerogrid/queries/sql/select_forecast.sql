SELECT run_id, start_date, constituent_type, latitude, longitude, forecast_time, constituent_value
FROM located SEMI JOIN species USING (constituent_type)
WHERE start_date = TIMESTAMP '2026-03-22' AND forecast_time BETWEEN 0 AND 96
  AND latitude BETWEEN 53 AND 70.05 AND longitude BETWEEN 10 AND 31.4
