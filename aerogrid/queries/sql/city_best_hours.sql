WITH burdens AS (
    SELECT latitude, longitude, valid_utc, max(value / medium) AS burden
    FROM live_rows JOIN species USING (constituent_type) GROUP BY ALL
),
stretches AS (
    SELECT latitude, longitude, a.valid_utc AS start_utc, max(b.burden) AS burden
    FROM burdens a JOIN burdens b USING (latitude, longitude)
    WHERE b.valid_utc - a.valid_utc IN (to_hours(0), to_hours(1), to_hours(2))
    GROUP BY ALL HAVING count(*) = 3
)
SELECT geoname_id, start_local::DATE AS local_date, start_utc, start_local, burden
FROM (SELECT *, timezone(tz, timezone('UTC', start_utc)) AS start_local
      FROM city_zones JOIN stretches USING (latitude, longitude))
WHERE start_local::TIME BETWEEN TIME '06:00' AND TIME '19:00'
QUALIFY row_number() OVER (PARTITION BY geoname_id, local_date ORDER BY burden, start_utc) = 1
