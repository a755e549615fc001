SELECT request_id, status, geoname_id, city, timezone, grid_latitude, grid_longitude FROM resolved
