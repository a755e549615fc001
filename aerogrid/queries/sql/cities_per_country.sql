SELECT row_number() OVER (ORDER BY count(*) DESC, country_code)::INT AS position,
       country_code, count(*) AS city_count
FROM cities GROUP BY country_code QUALIFY position <= 20
