SELECT latitude, longitude, constituent_type, display_label, position, active, peak, log_axis_max,
       list({'valid_utc': valid_utc, 'value': value} ORDER BY valid_utc, value) AS points
FROM point_panels JOIN live_rows USING (latitude, longitude, constituent_type) GROUP BY ALL
