SELECT cell_size, (floor(latitude / cell_size) * cell_size)::DECIMAL(9,6) AS south,
       (floor(longitude / cell_size) * cell_size)::DECIMAL(9,6) AS west, constituent_type,
       valid_utc, count(*) AS point_count, avg(raw_value) AS mean_value, max(raw_value) AS peak
FROM live_hours, (VALUES (0.5), (1.0), (2.0)) sizes (cell_size) GROUP BY ALL
