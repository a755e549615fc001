SELECT request_id, row_number() OVER (
           PARTITION BY request_id ORDER BY population DESC NULLS LAST, geoname_id)::INT AS position,
       geoname_id, name, ascii_name, country_code, name || ', ' || country_code AS label
FROM requests JOIN cities ON lower(ascii_name) LIKE lower(text) || '%'
WHERE endpoint = 'cities' AND length(text) >= 2
QUALIFY position <= 10
