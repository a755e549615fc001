WITH RECURSIVE high AS (
    SELECT latitude, longitude, constituent_type, valid_utc, value,
           valid_utc - to_hours(1) AS hour_before
    FROM live_hours JOIN species USING (constituent_type) WHERE value > medium
),
stretches AS (
    SELECT *, valid_utc AS first_utc FROM high
    WHERE (latitude, longitude, constituent_type, hour_before) NOT IN (
        SELECT (latitude, longitude, constituent_type, valid_utc) FROM high)
    UNION ALL
    SELECT h.*, first_utc FROM high h JOIN stretches s USING (latitude, longitude, constituent_type)
    WHERE h.hour_before = s.valid_utc
)
SELECT latitude, longitude, constituent_type, first_utc, max(valid_utc) AS last_utc,
       count(*) AS hour_count, max(value) AS peak,
       first(valid_utc ORDER BY value DESC, valid_utc) AS peak_utc
FROM stretches GROUP BY ALL
