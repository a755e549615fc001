SELECT start_date, TIMESTAMP '2026-03-28 12:00' AS load_timestamp, constituent_type,
       latitude, longitude, constituent_value, forecast_time
FROM latest_passing_snapshot
UNION ALL
SELECT * FROM live_forecast WHERE NOT EXISTS (FROM latest_passing_snapshot)
