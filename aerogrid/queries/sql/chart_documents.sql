WITH shown AS (
    SELECT * FROM (SELECT latitude, longitude, list(display_label ORDER BY display_label) AS traces
                   FROM point_panels GROUP BY ALL)
    NATURAL JOIN (SELECT latitude, longitude, count(*) AS point_count FROM live_rows GROUP BY ALL)
)
SELECT request_id, traces IS NOT NULL AS success,
       CASE WHEN status = 'missing_city' THEN 'City parameter is required'
            WHEN status = 'not_found' THEN 'City ''' || text || ''' not found'
            WHEN NOT success THEN 'Error generating plot' END AS error,
       if(success, city, NULL) AS city, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon,
       if(success, timezone, NULL) AS timezone, traces, point_count
FROM resolved LEFT JOIN shown ON latitude = grid_latitude AND longitude = grid_longitude
WHERE endpoint = 'plot'
