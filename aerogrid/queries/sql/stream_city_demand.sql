SELECT date_trunc('hour', requested_at) AS window_start, geoname_id, count(*) AS request_count,
       max(requested_at) AS last_requested_at
FROM resolved WHERE status = 'ok' GROUP BY ALL
