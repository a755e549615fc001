SELECT run_id, count(*) AS message_count, sum(len(flatten(grid_values)))::BIGINT AS cell_count,
       count(DISTINCT constituent_type) AS species_count,
       count(DISTINCT (constituent_type, forecast_time))
           FILTER (grib_code IS NOT NULL AND forecast_time BETWEEN 0 AND 96) AS field_count,
       field_count = 97 * (SELECT count(*) FROM species) AS complete,
       species_count >= 6 AND cell_count >= 1000 AS large_enough
FROM grid_messages LEFT JOIN species USING (constituent_type) GROUP BY run_id
