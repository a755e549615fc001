WITH series AS (
    SELECT geoname_id, offset_label, latitude, longitude, constituent_type,
           list({'valid_utc': valid_utc, 'valid_local': timezone(tz, timezone('UTC', valid_utc)),
                 'value': value} ORDER BY valid_utc, value) AS points
    FROM city_clocks JOIN live_rows USING (latitude, longitude) GROUP BY ALL
),
shown AS (SELECT * FROM series JOIN point_panels USING (latitude, longitude, constituent_type))
SELECT request_id, coalesce(position, 0) AS position,
       if(status = 'ok' AND position IS NULL, 'no_data', status) AS status, shown.geoname_id,
       display_label, active, peak, log_axis_max,
       city || ' Local Time (' || offset_label || ')' AS axis_label, points
FROM resolved LEFT JOIN shown ON resolved.geoname_id = shown.geoname_id WHERE endpoint = 'plots'
