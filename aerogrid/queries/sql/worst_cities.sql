SELECT country_code, constituent_type, row_number() OVER (
           PARTITION BY country_code, constituent_type
           ORDER BY peak DESC, population DESC NULLS LAST, geoname_id)::INT AS position,
       geoname_id, name, peak
FROM city_zones JOIN (SELECT * EXCLUDE (position) FROM point_panels) USING (latitude, longitude)
QUALIFY position <= 10
