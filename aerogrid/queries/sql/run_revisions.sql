WITH runs AS (
    SELECT start_date, lag(start_date) OVER (ORDER BY start_date) AS previous_start
    FROM (SELECT DISTINCT start_date FROM run_values)
),
changes AS (
    SELECT n.start_date, constituent_type, previous_start, n.value - o.value AS change
    FROM run_values n JOIN run_values o USING (latitude, longitude, constituent_type, valid_utc)
    JOIN runs ON n.start_date = runs.start_date AND o.start_date = previous_start
)
SELECT start_date, constituent_type, previous_start, count(*) AS pair_count,
       avg(change) AS mean_change, avg(abs(change)) AS mean_abs_change,
       max(abs(change)) AS max_abs_change, count(*) FILTER (change > 0) AS raised_count
FROM changes GROUP BY ALL
