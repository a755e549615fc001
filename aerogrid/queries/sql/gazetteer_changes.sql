SELECT coalesce(geonameid, geoname_id) AS geoname_id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN geonameid IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       list_filter([
           if(n.admin1_code IS DISTINCT FROM o.admin1_code, 'admin1_code', NULL),
           if(n.asciiname IS DISTINCT FROM o.ascii_name, 'ascii_name', NULL),
           if(n.country_code IS DISTINCT FROM o.country_code, 'country_code', NULL),
           if(n.latitude::DECIMAL(9,6) <> o.latitude, 'latitude', NULL),
           if(n.longitude::DECIMAL(9,6) <> o.longitude, 'longitude', NULL),
           if(n.name IS DISTINCT FROM o.name, 'name', NULL),
           if(n.population IS DISTINCT FROM o.population, 'population', NULL),
           if(n.timezone IS DISTINCT FROM o.timezone, 'timezone', NULL)
       ], lambda c: c IS NOT NULL AND geonameid = o.geoname_id) AS changed_columns
FROM (SELECT DISTINCT * FROM served_places) n FULL JOIN cities o ON geonameid = o.geoname_id
WHERE change <> 'changed' OR len(changed_columns) > 0
