WITH considered AS (SELECT * FROM located WHERE forecast_time BETWEEN 0 AND 96),
expected AS (
    SELECT run_id, 97 * count(DISTINCT (latitude, longitude)) AS expected_cells
    FROM considered GROUP BY run_id
),
found AS (
    SELECT run_id, constituent_type, count(*) AS row_count, list(DISTINCT forecast_time) AS leads,
           count(DISTINCT (latitude, longitude, forecast_time)) AS present,
           count(DISTINCT (latitude, longitude, forecast_time))
               FILTER (isfinite(constituent_value)) AS valued
    FROM considered GROUP BY ALL
)
SELECT run_id, constituent_type, expected_cells, coalesce(present, 0) AS present_cells,
       coalesce(valued, 0) AS valued_cells, coalesce(row_count - present, 0) AS surplus_rows,
       list_filter(range(97), lambda h: h NOT IN coalesce(leads, []))::INT[] AS missing_leads
FROM expected CROSS JOIN species LEFT JOIN found USING (run_id, constituent_type)
