SELECT run_id, row_count, species_count,
       CASE WHEN missing_values + long_species + bad_coordinates > 0 THEN 'constraint'
            WHEN publishable THEN 'published' ELSE gate END AS outcome,
       max(run_id) FILTER (publishable) OVER so_far AS live_run_id,
       coalesce(arg_max(row_count, run_id) FILTER (publishable) OVER so_far, 0) AS live_rows
FROM snapshot_checks
WINDOW so_far AS (ORDER BY run_id)
