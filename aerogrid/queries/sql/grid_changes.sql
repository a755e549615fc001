WITH steps AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM snapshot_checks
    QUALIFY previous_run_id IS NOT NULL
),
grids AS (SELECT DISTINCT run_id AS owner, latitude, longitude FROM located),
newer AS (SELECT * EXCLUDE (owner) FROM steps JOIN grids ON owner = run_id),
older AS (SELECT * EXCLUDE (owner) FROM steps JOIN grids ON owner = previous_run_id),
changes AS (
    SELECT *, 'added' AS change FROM (FROM newer EXCEPT FROM older)
    UNION ALL SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer)
)
SELECT run_id, latitude, longitude, previous_run_id, change, count(geoname_id) AS city_count
FROM changes LEFT JOIN city_zones USING (latitude, longitude) GROUP BY ALL
