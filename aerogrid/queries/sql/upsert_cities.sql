SELECT *, 'kept' AS action FROM cities ANTI JOIN geocoded USING (geoname_id)
UNION ALL
SELECT id, geocoded.*, created_at, 'updated' FROM geocoded JOIN cities USING (geoname_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM cities) + row_number() OVER (ORDER BY geoname_id),
       *, TIMESTAMP '2026-03-28 12:00', 'inserted'
FROM geocoded ANTI JOIN cities USING (geoname_id)
