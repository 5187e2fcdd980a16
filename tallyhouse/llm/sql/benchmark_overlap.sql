WITH worded AS (
    SELECT side, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', * FROM benchmark)
),
windows AS (
    SELECT DISTINCT CAST(id AS VARCHAR) AS item_id, words[start:start + 9] AS phrase
    FROM worded, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(start)
    WHERE side = 'item' AND len(words) > 0
),
phrases AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[place:place + size - 1] FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT len(phrase) AS size FROM windows)
    WHERE side = 'document'
),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list(DISTINCT item_id) FILTER (item_id IS NOT NULL) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS place FROM phrases JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE side = 'document'
