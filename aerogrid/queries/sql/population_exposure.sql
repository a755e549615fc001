SELECT country_code, constituent_type, valid_utc, level, count(*) AS city_count,
       sum(coalesce(population, 0))::BIGINT AS population
FROM city_zones JOIN live_hours USING (latitude, longitude) JOIN levels USING (constituent_type)
WHERE value > above AND value <= up_to GROUP BY ALL
