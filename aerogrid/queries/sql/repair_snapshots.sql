WITH RECURSIVE
holed AS (
    SELECT *, coalesce(isfinite(constituent_value), false) AS valued,
           latitude IS NULL OR longitude IS NULL AS misplaced
    FROM archive_rows QUALIFY NOT bool_and(valued) OVER (PARTITION BY run_id)
),
cells AS (
    SELECT run_id, start_date, constituent_type, forecast_time, latitude, longitude,
           bool_or(valued) AS valued
    FROM holed WHERE NOT misplaced GROUP BY ALL
),
-- The cells that have a value or are connected to one.
reached AS (
    SELECT * FROM cells WHERE valued
    UNION
    SELECT hole.* FROM cells hole
    JOIN reached r USING (run_id, start_date, constituent_type, forecast_time)
    WHERE NOT hole.valued AND (hole.latitude = r.latitude OR hole.longitude = r.longitude)
      AND abs(hole.latitude - r.latitude) + abs(hole.longitude - r.longitude) = 0.1
),
repaired AS (
    SELECT run_id, constituent_type, misplaced,
           constituent_value IS NULL OR isnan(constituent_value) AS missing
    FROM holed WHERE valued OR misplaced
    UNION ALL
    SELECT run_id, constituent_type, false, r.valued IS NULL
    FROM cells hole LEFT JOIN reached r
        USING (run_id, start_date, constituent_type, forecast_time, latitude, longitude)
    WHERE NOT hole.valued
)
SELECT run_id, count(*) AS row_count, count(DISTINCT constituent_type) AS species_count,
       count(*) FILTER (missing) AS missing_values,
       count(*) FILTER (length(constituent_type) > 50) AS long_species,
       count(*) FILTER (misplaced) AS bad_coordinates,
       CASE WHEN species_count < 6 THEN 'too_few_species'
            WHEN row_count < 1000 THEN 'too_few_rows' ELSE 'ok' END AS gate,
       gate = 'ok' AND missing_values + long_species + bad_coordinates = 0 AS publishable
FROM repaired GROUP BY run_id
