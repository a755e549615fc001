WITH tops AS (
    SELECT latitude, longitude, valid_utc, max(raw_value) AS top_value,
           first(constituent_type ORDER BY raw_value DESC, constituent_type) AS top_species
    FROM live_rows GROUP BY ALL
)
SELECT request_id,
       CASE WHEN status <> 'ok' THEN status WHEN g.latitude IS NULL THEN 'no_data'
            WHEN top_value IS NULL THEN 'not_covered' ELSE 'ok' END AS status,
       geoname_id, top_species, top_value
FROM resolved
LEFT JOIN live_grid g ON g.latitude = grid_latitude AND g.longitude = grid_longitude
LEFT JOIN tops t ON t.latitude = grid_latitude AND t.longitude = grid_longitude
                AND valid_utc = date_trunc('hour', requested_at)
