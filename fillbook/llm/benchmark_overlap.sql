WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), split AS MATERIALIZED (
    SELECT * EXCLUDE (text), row_number() OVER () AS text_no, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), runs AS (
    SELECT *, list(word) OVER (
               PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT item_id, run FROM runs WHERE is_item AND place <= greatest(size - 9, 1)
), hits AS (
    SELECT d.doc_id, w.item_id, d.place + unnest(range(width)) AS place
    FROM runs d
    JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(d.run)
    JOIN windows w ON w.run = d.run[1:width]
    WHERE NOT d.is_item
), found AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, coalesce(len(words), 0) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN found USING (doc_id)
WHERE NOT is_item
