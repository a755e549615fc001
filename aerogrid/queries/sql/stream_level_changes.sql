SELECT latitude, longitude, constituent_type, valid_utc, start_date, level,
       lead(start_date) OVER newest_first AS previous_start,
       lead(level) OVER newest_first AS previous_level
FROM run_values JOIN levels USING (constituent_type) WHERE value > above AND value <= up_to
WINDOW newest_first AS (
    PARTITION BY latitude, longitude, constituent_type, valid_utc ORDER BY start_date DESC)
QUALIFY row_number() OVER newest_first = 1 AND level <> previous_level
