SELECT l.constituent_type, level, greatest(above, 0.1) AS lower_edge,
       least(up_to, 1e9) AS upper_edge, count(value) AS row_count,
       count(DISTINCT (latitude, longitude)) FILTER (value IS NOT NULL) AS point_count
FROM levels l
LEFT JOIN live_rows f ON l.constituent_type = f.constituent_type AND value > above AND value <= up_to
GROUP BY ALL
