SELECT DISTINCT geonameid,
       (latitude BETWEEN 53 AND 70.05 AND longitude BETWEEN 10 AND 31.4) IS TRUE AS in_main_box,
       (latitude BETWEEN 56 AND 71 AND longitude BETWEEN 3 AND 36) IS TRUE AS in_export_box,
       (country_code IN (SELECT country_code FROM allowed_countries)) IS TRUE AS allowed_country
FROM gazetteer
