SELECT name, latitude, longitude,
       2 * 6371 * asin(sqrt(least(1, pow(sin((radians(latitude) - phi) / 2), 2)
           + cos(phi) * cos(radians(latitude)) * pow(sin((radians(longitude) - lam) / 2), 2))))
           AS distance_km
FROM live_grid, (
    SELECT name, radians(lat::DECIMAL(9,6)) AS phi, radians(lon::DECIMAL(9,6)) AS lam
    FROM named_locations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
