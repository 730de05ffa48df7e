WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT (
        base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > len(lines)
        OR 2 * length(regexp_replace(body, '[^\pL\pM]', '', 'g')) < word_chars
        OR 2 * length(regexp_replace(body, '[^\p{Lu}]', '', 'g')) > length(regexp_replace(body, '[^\pL\pM]', '', 'g'))
    ) AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
