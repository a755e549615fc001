SELECT request_id, constituent_type, row_number() OVER (
           PARTITION BY request_id, constituent_type ORDER BY valid_utc, value)::INT AS position,
       geoname_id, coalesce(display_label, constituent_type) AS display_label, valid_utc,
       timezone(tz, timezone('UTC', valid_utc)) AS valid_local, value
FROM resolved JOIN city_zones USING (geoname_id) JOIN live_rows USING (latitude, longitude)
LEFT JOIN species USING (constituent_type)
WHERE endpoint = 'plot'
