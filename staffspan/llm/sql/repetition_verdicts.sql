WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        string_split(coalesce(text, ''), chr(10)) AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$$%&|<>]')) AS n_symbols
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), following_words AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM words
), repeated AS (
    SELECT doc_id, n, place
    FROM (SELECT *, unnest([3, 5, 6, 7, 8, 9, 10]) AS n FROM following_words)
    WHERE place + n - 1 <= n_words
    QUALIFY count(*) OVER (PARTITION BY doc_id, n, array_to_string(ahead[:n], ' ')) > 1
), covered AS (
    SELECT DISTINCT doc_id, n, unnest(range(place, place + n)) AS place FROM repeated
), coverage AS (
    SELECT doc_id, sum(words) FILTER (n = 3) AS n_repeat_words, map(list(n), list(chars)) AS chars
    FROM (
        SELECT doc_id, n, count(*) AS words, sum(length(word)) AS chars
        FROM covered JOIN words USING (doc_id, place)
        GROUP BY ALL
    )
    GROUP BY doc_id
), line_copies AS (
    SELECT doc_id, sum(copies) AS n_dup_lines, sum(copies * chars) AS line_chars
    FROM (
        SELECT doc_id, count(*) - 1 AS copies,
            length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
        FROM (SELECT doc_id, unnest(lines) AS line FROM split)
        GROUP BY doc_id, line
    )
    WHERE chars > 0
    GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        n_symbols,
        coalesce(n_dup_lines, 0)::BIGINT AS n_dup_lines,
        coalesce(n_repeat_words, 0)::BIGINT AS n_repeat_words,
        coalesce(line_chars / word_chars, 0) AS dup_line_share,
        coalesce(chars[5] / word_chars, 0) AS dup_5gram_share,
        coalesce(chars[6] / word_chars, 0) AS dup_6gram_share,
        coalesce(chars[7] / word_chars, 0) AS dup_7gram_share,
        coalesce(chars[8] / word_chars, 0) AS dup_8gram_share,
        coalesce(chars[9] / word_chars, 0) AS dup_9gram_share,
        coalesce(chars[10] / word_chars, 0) AS dup_10gram_share
    FROM split LEFT JOIN coverage USING (doc_id) LEFT JOIN line_copies USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND dup_line_share <= 0.2
        AND dup_5gram_share <= 0.30 AND dup_6gram_share <= 0.28 AND dup_7gram_share <= 0.26
        AND dup_8gram_share <= 0.24 AND dup_9gram_share <= 0.22 AND dup_10gram_share <= 0.20 AS kept,
    COLUMNS('_share')
FROM measured
