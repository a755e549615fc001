SELECT DISTINCT geonameid, grid_latitude, grid_longitude, distance_km
FROM gazetteer JOIN nearest_four ON latitude = lat AND longitude = lon AND nearness = 1
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
