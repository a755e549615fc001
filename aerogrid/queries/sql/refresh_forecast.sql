WITH accepted AS (
    SELECT run_id FROM passing_deliveries WHERE run_id = (SELECT max(run_id) FROM grid_messages)
)
SELECT start_date, TIMESTAMP '2026-03-31 15:00' AS load_timestamp, constituent_type,
       latitude, longitude, constituent_value, forecast_time
FROM message_cells JOIN accepted USING (run_id)
UNION ALL
SELECT * FROM live_forecast WHERE NOT EXISTS (FROM accepted)
