SELECT geoname_id, constituent_type, min(valid_utc) AS first_utc,
       timezone(tz, timezone('UTC', first_utc)) AS first_local,
       count(DISTINCT valid_utc) AS hour_count, max(value) AS peak,
       if(peak > high, 'Very High', 'High') AS level
FROM city_zones JOIN live_rows USING (latitude, longitude) JOIN species USING (constituent_type)
WHERE value > medium
  AND valid_utc BETWEEN TIMESTAMP '2026-03-28 12:00' AND TIMESTAMP '2026-03-29 12:00'
GROUP BY geoname_id, constituent_type, tz, high
