WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS list
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), stretches AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT is_item, id, text_no, unnest(list) AS word, generate_subscripts(list, 1) AS place
        FROM texts)
), windows AS (
    SELECT id AS item_id, ahead AS phrase FROM stretches WHERE is_item AND (place = 1 OR len(ahead) = 10)
), hits AS (
    SELECT id AS doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM stretches, (SELECT DISTINCT len(phrase) AS size FROM windows), windows
    WHERE NOT is_item AND len(phrase) = size AND ahead[:size] = phrase
)
SELECT id AS doc_id, coalesce(len(list), 0) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
GROUP BY id, len(list)
