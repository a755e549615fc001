WITH findings AS (
    SELECT geonameid, name IS NULL AS name_null, asciiname IS NULL AS asciiname_null,
           country_code IS NULL AS country_null,
           latitude IS NULL OR longitude IS NULL AS coordinate_null,
           length(name) > 200 AS name_length, length(asciiname) > 200 AS asciiname_length,
           length(country_code) > 2 AS country_length, length(admin1_code) > 20 AS admin1_length,
           length(timezone) > 40 AS timezone_length,
           round(abs(latitude), 6) >= 1000 OR round(abs(longitude), 6) >= 1000 AS coordinate_range,
           row_number() OVER (PARTITION BY geonameid) > 1 AS id_repeated
    FROM gazetteer
    -- A row that breaks nothing, so that an empty gazetteer still lists every rule.
    UNION ALL BY NAME SELECT NULL AS geonameid
)
SELECT rule, count(*) FILTER (broken) AS violations,
       min(geonameid) FILTER (broken) AS first_geonameid
FROM findings UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (geonameid))))
GROUP BY rule
