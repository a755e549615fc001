SELECT c.geoname_id, s.geoname_id AS resolved_geoname_id,
       c.grid_latitude = s.grid_latitude AND c.grid_longitude = s.grid_longitude AS same_grid_point
FROM cities c LEFT JOIN spellings s
    ON spelling = lower(regexp_replace(c.ascii_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
WHERE c.geoname_id IS DISTINCT FROM s.geoname_id
