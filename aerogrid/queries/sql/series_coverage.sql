SELECT geoname_id, constituent_type, min(valid_utc) AS first_utc, max(valid_utc) AS last_utc,
       count(DISTINCT valid_utc) AS hour_count,
       TIMESTAMP '2026-03-28 12:00' BETWEEN first_utc AND last_utc AS covers_now,
       if(covers_now, any_value(now_local), NULL) AS now_local,
       any_value(offset_label) AS offset_label
FROM city_clocks JOIN live_rows USING (latitude, longitude) GROUP BY geoname_id, constituent_type
