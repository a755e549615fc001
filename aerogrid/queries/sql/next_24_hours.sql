SELECT geoname_id, constituent_type,
       list({'valid_utc': valid_utc, 'valid_local': timezone(tz, timezone('UTC', valid_utc)),
             'value': value} ORDER BY valid_utc, value) AS points
FROM city_zones JOIN live_rows USING (latitude, longitude)
WHERE valid_utc BETWEEN TIMESTAMP '2026-03-28 12:00' AND TIMESTAMP '2026-03-29 12:00'
GROUP BY ALL
