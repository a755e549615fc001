SELECT geoname_id,
       CASE WHEN g.latitude IS NULL THEN 'orphaned'
            WHEN (n.grid_latitude, n.grid_longitude) = (g.latitude, g.longitude) THEN 'unchanged'
            ELSE 'moved' END AS status,
       n.grid_latitude, n.grid_longitude, distance_km
FROM cities c
LEFT JOIN nearest_four n ON c.latitude::DOUBLE = lat AND c.longitude::DOUBLE = lon AND nearness = 1
LEFT JOIN live_grid g ON c.grid_latitude = g.latitude AND c.grid_longitude = g.longitude
