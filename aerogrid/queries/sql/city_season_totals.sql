WITH history AS (
    SELECT latitude, longitude, constituent_type, valid_utc, greatest(constituent_value, 0) AS value
    FROM located WHERE isfinite(constituent_value)
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, constituent_type, valid_utc
                               ORDER BY start_date DESC, run_id DESC, constituent_value DESC) = 1
)
SELECT geoname_id, constituent_type, local_date,
       count(*) AS hour_count, avg(value) AS mean_value, max(value) AS peak,
       sum(sum(value)) OVER (PARTITION BY geoname_id, constituent_type, year(local_date)
                             ORDER BY local_date) / 24 AS season_total
FROM (SELECT *, timezone(tz, timezone('UTC', valid_utc))::DATE AS local_date
      FROM city_zones JOIN history USING (latitude, longitude))
GROUP BY geoname_id, constituent_type, local_date
