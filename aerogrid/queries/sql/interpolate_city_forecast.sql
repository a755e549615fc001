WITH sources AS (
    SELECT geoname_id, n.grid_latitude AS latitude, n.grid_longitude AS longitude,
           1 / pow(greatest(distance_km, 0.001), 2) AS weight
    FROM cities c JOIN nearest_four n ON c.latitude::DOUBLE = lat AND c.longitude::DOUBLE = lon
)
SELECT geoname_id, constituent_type, valid_utc, sum(weight * value) / sum(weight) AS value,
       count(*)::INT AS source_count
FROM sources JOIN live_hours USING (latitude, longitude) GROUP BY ALL
