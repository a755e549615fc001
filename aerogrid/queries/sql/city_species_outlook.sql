SELECT DISTINCT geonameid, p.constituent_type, name, display_label, position, active, peak, level
FROM served_places s
JOIN nearest_four ON s.latitude = lat AND s.longitude = lon AND nearness = 1
JOIN point_panels p ON p.latitude = grid_latitude AND p.longitude = grid_longitude
LEFT JOIN levels l ON l.constituent_type = p.constituent_type AND peak > above AND peak <= up_to
