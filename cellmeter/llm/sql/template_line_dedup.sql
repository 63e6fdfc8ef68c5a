WITH texts AS (
    SELECT min(doc_id) AS id, text, string_split(text, chr(10)) AS lines FROM documents GROUP BY text
), lines AS (
    SELECT id, number, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        [if(regexp_matches(word, '[0-9@/]'), '<*>', word) FOR word IN words] AS masked,
        if(len([word FOR word IN words IF NOT regexp_matches(word, '[0-9@/]')]) = 0, words, masked) AS tokens
    FROM (SELECT id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM texts)
), cells AS (
    SELECT *, count(DISTINCT (id, shape)) OVER (PARTITION BY size, path, place, token) AS support
    FROM (
        SELECT id, number, hash(tokens) AS shape, len(tokens) AS size, tokens[1:2] AS path,
            unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM lines
    )
), supported AS (
    SELECT id, number, list(support ORDER BY support DESC)[(7 * size + 9) // 10] AS line_support
    FROM cells
    GROUP BY id, number, size
), templates AS (
    SELECT id, number,
        string_agg(if(support >= 5 AND 2 * support >= line_support, token, '<*>'), ' ' ORDER BY place) AS template
    FROM cells JOIN supported USING (id, number)
    WHERE line_support >= 5
    GROUP BY id, number
), dropped AS (
    SELECT id, number, true AS is_dropped
    FROM templates
    WINDOW uses AS (PARTITION BY template)
    QUALIFY count(DISTINCT id) OVER uses >= 5 AND id > min(id) OVER uses
), cleaned AS (
    SELECT id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_dropped IS NULL), '') AS rest,
        count(is_dropped) AS removed_lines
    FROM lines LEFT JOIN dropped USING (id, number)
    GROUP BY id
)
SELECT doc_id, rest AS text, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN texts USING (text) LEFT JOIN cleaned USING (id)
