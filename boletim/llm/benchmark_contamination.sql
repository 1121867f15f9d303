WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT CAST(id AS VARCHAR) AS item_id, least(len(words), 13) AS width,
        array_to_string(words[place:place + 12], ' ') AS passage
    FROM worded, unnest(range(1, greatest(len(words) - 11, 2))) AS places(place)
    WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, place, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM worded, (SELECT DISTINCT width FROM windows),
        unnest(range(1, len(words) - width + 2)) AS places(place)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT id, item_id, unnest(range(place, place + width)) AS word
        FROM stretches JOIN windows USING (passage, width)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
