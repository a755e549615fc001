SELECT kind, query_text,
       (row_number() OVER (PARTITION BY kind, query_text
                           ORDER BY population DESC NULLS LAST, geoname_id))::INT AS position,
       geoname_id, name, ascii_name, country_code, timezone, grid_latitude, grid_longitude
FROM cities,
     (VALUES ('name', 'VÄLMÖRSUND'), ('name', 'valmorsund'), ('prefix', 'Ka'), ('prefix', 'VALM'))
         AS lookups(kind, query_text)
WHERE if(kind = 'name', lower(query_text) IN (lower(name), lower(ascii_name)),
         starts_with(lower(ascii_name), lower(query_text)))
QUALIFY position <= if(kind = 'name', 1, 10)
