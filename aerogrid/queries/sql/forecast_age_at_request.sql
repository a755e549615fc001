WITH served AS (
    SELECT run_id, try_strptime(run_id, '%Y%m%d_%H%M%S') AS entered, max(start_date) AS start_date,
           min(valid_utc) AS first_utc, max(valid_utc) AS last_utc
    FROM archive_rows JOIN snapshot_checks USING (run_id) WHERE publishable GROUP BY run_id
)
SELECT request_id, run_id, start_date,
       trunc(epoch(requested_at - start_date) / 3600)::BIGINT AS age_hours,
       coalesce(requested_at BETWEEN first_utc AND last_utc, false) AS covered
FROM requests ASOF LEFT JOIN served ON requested_at >= entered
