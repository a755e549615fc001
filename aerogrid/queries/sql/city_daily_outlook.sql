WITH days AS (
    SELECT geoname_id, constituent_type, timezone(tz, timezone('UTC', valid_utc))::DATE AS local_date,
           count(*) AS hour_count, avg(value) AS mean_value, max(value) AS peak,
           first(valid_utc ORDER BY value DESC, valid_utc) AS peak_utc
    FROM city_zones JOIN live_hours USING (latitude, longitude) GROUP BY ALL
)
SELECT d.*, level FROM days d
LEFT JOIN levels l ON l.constituent_type = d.constituent_type AND peak > above AND peak <= up_to
