SELECT geoname_id, f.constituent_type, coalesce(display_label, f.constituent_type) AS display_label,
       valid_utc, timezone(tz, timezone('UTC', valid_utc)) AS valid_local, value, level
FROM city_zones JOIN live_rows f USING (latitude, longitude)
LEFT JOIN species USING (constituent_type)
LEFT JOIN levels l ON l.constituent_type = f.constituent_type AND value > above AND value <= up_to
