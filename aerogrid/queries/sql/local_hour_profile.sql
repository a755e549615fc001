SELECT country_code, constituent_type,
       hour(timezone(tz, timezone('UTC', valid_utc)))::INT AS local_hour, count(*) AS sample_count,
       avg(value) AS mean_value, median(value) AS median_value, max(value) AS peak
FROM city_zones JOIN live_hours USING (latitude, longitude) GROUP BY ALL
