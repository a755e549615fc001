SELECT run_id, start_date, constituent_type, latitude, longitude, forecast_time,
       max(constituent_value) AS constituent_value, count(*) AS copies
FROM located WHERE isfinite(constituent_value) AND length(constituent_type) <= 50 GROUP BY ALL
