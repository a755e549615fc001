-- Terms that several statements use. These statements are written for clarity, not for scale:
-- tests run them in DuckDB on small data and compare the Spark queries with the outcome.
WITH
-- Every live row with its valid time, and that value as charts show it.
live_rows AS (
    SELECT latitude, longitude, constituent_type, start_date + to_hours(forecast_time) AS valid_utc,
           constituent_value AS raw_value, greatest(constituent_value, 1) AS value
    FROM live_forecast
),
-- One row per point, species and hour.
live_hours AS (
    SELECT latitude, longitude, constituent_type, valid_utc,
           max(raw_value) AS raw_value, max(value) AS value
    FROM live_rows GROUP BY ALL
),
live_grid AS (SELECT DISTINCT latitude, longitude FROM live_forecast),
-- A value has the level whose range (above, up_to] holds it.
levels AS (
    SELECT constituent_type, unnest([0, 1, 2, 3]) AS severity,
           unnest(['Low', 'Medium', 'High', 'Very High']) AS level,
           unnest(['-inf'::DOUBLE, low, medium, high]) AS above,
           unnest([low, medium, high, 'inf'::DOUBLE]) AS up_to
    FROM species
),
-- The ranked summary of each series.
point_panels AS (
    SELECT *, row_number() OVER (
                  PARTITION BY latitude, longitude
                  ORDER BY active DESC, display_label, constituent_type)::INT AS position,
           list_filter(range(3, 310), lambda n: pow(10, n) >= peak)[1]::INT AS log_axis_max
    FROM (SELECT latitude, longitude, constituent_type,
                 coalesce(s.display_label, constituent_type) AS display_label,
                 count(*) FILTER (value > 1) >= 10 AS active, max(value) AS peak
          FROM live_rows LEFT JOIN species s USING (constituent_type) GROUP BY ALL)
),
-- Cities at their stored grid points, with the zone of their clocks.
city_zones AS (
    SELECT geoname_id, name, country_code, population,
           grid_latitude AS latitude, grid_longitude AS longitude,
           if(timezone IN (SELECT name FROM pg_timezone_names()), timezone, 'UTC') AS tz
    FROM cities
),
city_clocks AS (
    SELECT *, timezone(tz, TIMESTAMPTZ '2026-03-28 12:00:00+00') AS now_local,
           printf('UTC%+d', trunc(epoch(now_local - TIMESTAMP '2026-03-28 12:00') / 3600)::INT)
               AS offset_label
    FROM city_zones
),
-- Each request once, with its trimmed text.
requests AS (
    SELECT DISTINCT request_id, requested_at, endpoint,
           nullif(regexp_replace(query_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS text
    FROM city_requests
),
-- The city that answers to each lower-case spelling.
spellings AS (
    SELECT * FROM (SELECT *, unnest([lower(name), lower(ascii_name)]) AS spelling FROM cities)
    WHERE spelling <> ''
    QUALIFY row_number() OVER (
        PARTITION BY spelling ORDER BY population DESC NULLS LAST, geoname_id) = 1
),
resolved AS (
    SELECT r.*, geoname_id, grid_latitude, grid_longitude,
           CASE WHEN text IS NULL THEN 'missing_city' WHEN geoname_id IS NULL THEN 'not_found'
                ELSE 'ok' END AS status,
           if(geoname_id IS NULL, NULL, coalesce(nullif(name, ''), text)) AS city,
           if(geoname_id IS NULL, NULL, coalesce(nullif(s.timezone, ''), 'UTC')) AS timezone
    FROM requests r LEFT JOIN spellings s ON lower(text) = spelling
    WHERE endpoint IN ('plot', 'plots')
),
-- Gazetteer rows in a listed country and in the forecast area.
served_places AS (
    SELECT * FROM gazetteer
    WHERE country_code IN (SELECT country_code FROM allowed_countries)
      AND latitude BETWEEN 53 AND 70.05 AND longitude BETWEEN 10 AND 31.4
),
-- Every grid point, ranked by distance from each position that a place or a city has.
positions AS (
    SELECT latitude AS lat, longitude AS lon FROM gazetteer
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    UNION SELECT latitude::DOUBLE, longitude::DOUBLE FROM cities
),
nearest_four AS (
    SELECT *, row_number() OVER (
                  PARTITION BY lat, lon
                  ORDER BY round(distance_km, 6), grid_latitude, grid_longitude) AS nearness
    FROM (SELECT lat, lon, latitude AS grid_latitude, longitude AS grid_longitude,
                 2 * 6371 * asin(sqrt(least(1,
                     pow(sin((radians(latitude) - radians(lat)) / 2), 2)
                     + cos(radians(lat)) * cos(radians(latitude))
                     * pow(sin((radians(longitude) - radians(lon)) / 2), 2)))) AS distance_km
          FROM positions, live_grid)
    QUALIFY nearness <= 4
),
-- The served places that the cities table accepts, at their nearest grid points.
geocoded AS (
    SELECT DISTINCT geonameid AS geoname_id, name, asciiname AS ascii_name, country_code,
           admin1_code, population, timezone, latitude::DECIMAL(9,6) AS latitude,
           longitude::DECIMAL(9,6) AS longitude, grid_latitude, grid_longitude
    FROM served_places JOIN nearest_four ON latitude = lat AND longitude = lon AND nearness = 1
    WHERE length(name) <= 200 AND length(asciiname) <= 200
      AND coalesce(length(admin1_code), 0) <= 20 AND coalesce(length(timezone), 0) <= 40
),
-- Archive rows with their rounded point, null where it does not fit.
archive_rows AS (
    SELECT *, try_cast(lat AS DECIMAL(9,6)) AS latitude, try_cast(lon AS DECIMAL(9,6)) AS longitude,
           start_date + to_hours(forecast_time) AS valid_utc
    FROM forecast_snapshots
),
located AS (SELECT * FROM archive_rows WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
-- One value per point, species, run and lead hour.
run_values AS (
    SELECT latitude, longitude, constituent_type, start_date, forecast_time, valid_utc,
           constituent_value AS value
    FROM located WHERE isfinite(constituent_value)
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, constituent_type, start_date, forecast_time
        ORDER BY run_id DESC, constituent_value DESC) = 1
),
-- Forecasts of a day or more ahead, with the shortest forecast for the same hour.
verified AS (
    SELECT * FROM run_values
    JOIN (SELECT latitude, longitude, constituent_type, valid_utc,
                 arg_min(value, forecast_time) AS truth
          FROM run_values WHERE forecast_time BETWEEN 0 AND 23 GROUP BY ALL)
        USING (latitude, longitude, constituent_type, valid_utc)
    WHERE forecast_time >= 24
),
snapshot_checks AS (
    SELECT run_id, count(*) AS row_count, count(DISTINCT constituent_type) AS species_count,
           count(*) FILTER (constituent_value IS NULL OR isnan(constituent_value)) AS missing_values,
           count(*) FILTER (length(constituent_type) > 50) AS long_species,
           count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS bad_coordinates,
           CASE WHEN species_count < 6 THEN 'too_few_species'
                WHEN row_count < 1000 THEN 'too_few_rows' ELSE 'ok' END AS gate,
           gate = 'ok' AND missing_values + long_species + bad_coordinates = 0 AS publishable
    FROM archive_rows GROUP BY run_id
),
-- The rows of the latest snapshot, or none if it fails its checks.
latest_passing_snapshot AS (
    SELECT * FROM archive_rows
    WHERE run_id = (SELECT max(run_id) FROM forecast_snapshots)
      AND run_id IN (SELECT run_id FROM snapshot_checks WHERE publishable)
),
-- The cells of the sound messages.
message_cells AS (
    SELECT run_id, constituent_type, run_date, run_hour, forecast_time, start_date,
           lat, lon, if(isnan(cell), NULL, cell) AS constituent_value,
           try_cast(lat AS DECIMAL(9,6)) AS latitude, try_cast(lon AS DECIMAL(9,6)) AS longitude
    FROM (SELECT * EXCLUDE (lats, lons, grid_values), unnest(flatten(lats)) AS lat,
                 unnest(flatten(lons)) AS lon, unnest(flatten(grid_values)) AS cell
          FROM (SELECT *, try_strptime(run_date::VARCHAR, '%Y%m%d') + to_hours(run_hour) AS start_date
                FROM grid_messages)
          WHERE start_date IS NOT NULL AND run_hour BETWEEN 0 AND 23
            AND list_transform(lats, lambda r: len(r)) = list_transform(lons, lambda r: len(r))
            AND list_transform(lats, lambda r: len(r)) = list_transform(grid_values, lambda r: len(r))
            AND list_count(flatten(lats || lons)) = len(flatten(lats || lons)))
),
passing_deliveries AS (
    SELECT run_id, max(start_date) AS newest_start FROM message_cells GROUP BY run_id
    HAVING count(DISTINCT constituent_type) >= 6 AND count(*) >= 1000
       AND count(constituent_value + latitude + longitude) = count(*)
       AND max(length(constituent_type)) <= 50
)
