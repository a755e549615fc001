WITH wanted AS (
    SELECT DISTINCT run_id, constituent_type, run_date, run_hour, forecast_time FROM grid_messages
    WHERE run_date = 20260330 AND run_hour = 0 AND forecast_time BETWEEN 0 AND 96
      AND constituent_type IN (SELECT constituent_type FROM species)
),
cells AS (
    SELECT * FROM message_cells NATURAL JOIN wanted WHERE run_id = (SELECT max(run_id) FROM wanted)
)
SELECT name, constituent_type, start_date + to_hours(forecast_time) AS valid_utc, constituent_value
FROM cells JOIN named_locations n
    ON latitude = try_cast(n.lat AS DECIMAL(9,6)) AND longitude = try_cast(n.lon AS DECIMAL(9,6))
WHERE (SELECT count(DISTINCT constituent_type) >= 6 AND count(*) >= 1000
              AND count(constituent_value + latitude + longitude) = count(*) FROM cells)
