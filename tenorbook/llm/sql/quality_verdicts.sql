WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS passage
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    )
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(whole, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_echoes
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT (base_failed OR 100 * n_symbols > 20 * n_words OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
        OR 2 * n_dup_lines > n_lines OR 2 * n_capitals > word_chars OR 100 * n_non_letters > 60 * word_chars
        OR 100 * n_echoes > 40 * n_words) AS kept
FROM measured
