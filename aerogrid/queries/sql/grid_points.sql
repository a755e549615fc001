SELECT latitude, longitude, row_count, species_count, count(geoname_id) AS city_count,
       coalesce(sum(population), 0)::BIGINT AS population
FROM (SELECT latitude, longitude, count(*) AS row_count,
             count(DISTINCT constituent_type) AS species_count FROM live_forecast GROUP BY ALL)
LEFT JOIN city_zones USING (latitude, longitude) GROUP BY ALL
