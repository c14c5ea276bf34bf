WITH worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
), placed AS (
    SELECT id, is_item, len(words) AS total, unnest(words) AS word,
        unnest(range(len(words))) AS place
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM placed
), wanted AS (
    SELECT id::VARCHAR AS item_id, words FROM ahead WHERE is_item AND len(words) = least(total, 10)
), offered AS (
    SELECT id, place, words[:size] AS words
    FROM ahead, (SELECT DISTINCT len(words) AS size FROM wanted)
    WHERE NOT is_item
), hit AS (
    SELECT id, count(DISTINCT place) AS n_hit, list(DISTINCT item_id ORDER BY item_id) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + len(words))) AS place
        FROM offered JOIN wanted USING (words)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hit USING (id)
WHERE NOT is_item
