WITH
texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(CAST(item_id AS VARCHAR), ''), text FROM benchmark
),
worded AS MATERIALIZED (
    SELECT doc_id, item_id, row_number() OVER () AS serial, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0),
placed AS (
    SELECT doc_id, item_id, serial, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
runs AS (SELECT *, list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
         FROM placed),
windows AS MATERIALIZED (
    SELECT doc_id, item_id, width, place, array_to_string(run[:width], ' ') AS run
    FROM runs JOIN widths ON width <= len(run) AND (item_id IS NULL OR width = least(size, 13))
),
hits AS (
    SELECT document.doc_id, item.item_id, unnest(range(document.place, document.place + document.width)) AS word
    FROM windows document JOIN windows item USING (run)
    WHERE document.item_id IS NULL AND item.item_id IS NOT NULL
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN found USING (doc_id) WHERE item_id IS NULL
