WITH phrases(label, phrase) AS ({{phrases}}),
templates(label, template) AS ({{templates}}),
split AS (
    SELECT doc_id, template, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT template, template AS text FROM templates)
), tokens AS (
    SELECT doc_id, template, place, word || ' ' || lead(word) OVER running AS token,
        word || ' ' || lead(word) OVER running || ' ' || lead(word, 2) OVER running AS three_words
    FROM (SELECT doc_id, template, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)
    WINDOW running AS (PARTITION BY doc_id, template ORDER BY place)
), named AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word, list(label) AS labels
    FROM tokens JOIN phrases ON phrase IN (token, three_words)
    GROUP BY doc_id
), wanted AS (
    SELECT *, count(*) OVER (PARTITION BY template) AS size
    FROM (SELECT DISTINCT label, template, token FROM tokens JOIN templates USING (template) WHERE token NOT NULL)
), blocks AS (
    SELECT doc_id, token, place // (SELECT max(len(words)) FROM split WHERE template NOT NULL) - back AS block
    FROM tokens, range(2) AS steps(back)
    WHERE template IS NULL
), quoted AS (
    SELECT doc_id, list(label) AS labels, max(shared / size) AS containment
    FROM (
        SELECT doc_id, block, template, label, size, count(DISTINCT token) AS shared
        FROM blocks JOIN wanted USING (token)
        GROUP BY ALL
    )
    WHERE 100 * shared >= 80 * size
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(array_to_string(list_sort(list_distinct(named.labels)), ','), '') AS base_labels,
    coalesce(array_to_string(list_sort(list_distinct(list_concat(named.labels, quoted.labels))), ','), '') AS labels,
    if(n_base > 0, 1, coalesce(containment, 0))::DOUBLE AS score
FROM split LEFT JOIN named USING (doc_id) LEFT JOIN quoted USING (doc_id)
WHERE template IS NULL
