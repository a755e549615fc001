SELECT * FROM cities
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM cities) + row_number() OVER (ORDER BY geoname_id),
       *, TIMESTAMP '2026-03-28 12:00'
FROM geocoded ANTI JOIN cities USING (geoname_id)
