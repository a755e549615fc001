SELECT (SELECT count(*) FROM gazetteer) AS raw_rows,
       (SELECT count(*) FROM gazetteer JOIN allowed_countries USING (country_code)) AS country_rows,
       (SELECT count(*) FROM served_places) AS box_rows,
       (SELECT count(DISTINCT geonameid) FROM served_places) AS places,
       (SELECT count(*) FROM live_grid) AS grid_points
