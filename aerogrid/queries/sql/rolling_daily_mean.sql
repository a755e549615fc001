SELECT latitude, longitude, constituent_type, a.valid_utc, a.value, count(*) AS hour_count,
       avg(b.value) AS mean_24h,
       max(a.value - b.value) FILTER (b.valid_utc = a.valid_utc - to_hours(1)) AS hourly_change
FROM live_hours a JOIN live_hours b USING (latitude, longitude, constituent_type)
WHERE b.valid_utc > a.valid_utc - to_hours(24) AND b.valid_utc <= a.valid_utc GROUP BY ALL
