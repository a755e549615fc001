SELECT latitude, longitude, constituent_type, valid_utc, constituent_value, start_date, run_id
FROM located WHERE isfinite(constituent_value)
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, constituent_type, valid_utc
                           ORDER BY start_date DESC, run_id DESC, constituent_value DESC) = 1
