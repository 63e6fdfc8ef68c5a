WITH insults(word) AS ({{insults}}),
split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        string_split(body, chr(10)) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS content, count(*) OVER eight AS size
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS words
    FROM (SELECT * FROM windows WHERE size = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
        range(8) AS steps(step)
    GROUP BY doc_id
), abuse AS (
    SELECT doc_id, count(*) AS words
    FROM (SELECT doc_id, unnest(words) AS word FROM split)
    WHERE lower(regexp_replace(word, '[!"''(),.:;?]', '', 'g')) IN (SELECT word FROM insults)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(split.words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        length(regexp_replace(body, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) AS n_letters,
        [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled_lines,
        len(filled_lines) - len(list_distinct(filled_lines)) AS n_dup_lines,
        len(lines) AS n_lines,
        len([w FOR w IN split.words IF regexp_matches(w, '[A-Z]') AND NOT regexp_matches(w, '[a-z]')]) AS n_capital,
        coalesce(repeated.words, 0) AS n_repeat_words,
        coalesce(abuse.words, 0) AS n_insults
    FROM split LEFT JOIN repeated USING (doc_id) LEFT JOIN abuse USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT (
        base_failed OR 10 * n_symbols > n_words OR 2 * n_capital > n_words OR 2 * n_letters < word_chars
        OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words OR 2 * n_dup_lines > n_lines
        OR (n_insults >= 2 AND 100 * n_insults >= n_words)
    ) AS kept
FROM measured
