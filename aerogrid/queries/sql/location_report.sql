SELECT name, constituent_type, row_number() OVER (
           PARTITION BY name, constituent_type ORDER BY valid_utc, raw_value)::INT AS position,
       valid_utc, raw_value AS constituent_value
FROM named_locations JOIN live_rows
    ON latitude = try_cast(lat AS DECIMAL(9,6)) AND longitude = try_cast(lon AS DECIMAL(9,6))
