SELECT left(lower(ascii_name), size) AS prefix, count(*) AS match_count,
       list(geoname_id ORDER BY population DESC NULLS LAST, geoname_id)[:10] AS geoname_ids
FROM (SELECT *, unnest(generate_series(2, length(lower(ascii_name)))) AS size FROM cities)
GROUP BY prefix
