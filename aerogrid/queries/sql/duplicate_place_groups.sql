WITH RECURSIVE places AS (
    SELECT DISTINCT geonameid, lower(asciiname) AS spelling, country_code, population,
           radians(latitude) AS phi, radians(longitude) AS lam
    FROM gazetteer WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
links AS (
    SELECT p.geonameid AS a, q.geonameid AS b FROM places p JOIN places q USING (spelling, country_code)
    WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin((q.phi - p.phi) / 2), 2)
              + cos(p.phi) * cos(q.phi) * pow(sin((q.lam - p.lam) / 2), 2)))) <= 5
),
reachable AS (FROM links UNION SELECT r.a, l.b FROM reachable r JOIN links l ON r.b = l.a),
grouped AS (
    SELECT a AS geonameid, min(b) AS group_id, count(*) AS group_size
    FROM reachable GROUP BY a HAVING count(*) > 1
)
SELECT grouped.*, row_number() OVER (
           PARTITION BY group_id ORDER BY population DESC NULLS LAST, geonameid) = 1 AS preferred
FROM grouped JOIN places USING (geonameid)
