SELECT row_number() OVER (
           ORDER BY name NULLS FIRST, country_code, population NULLS FIRST, latitude, longitude
       )::INT AS position, name, country_code, population, latitude, longitude
FROM served_places QUALIFY position <= 10
