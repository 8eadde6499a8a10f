WITH cut AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    )
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           len([word FOR word IN words IF lower(word) IN string_split(
               'the of and to a in is that it for was on with as be by this are at from have '
               || 'de la le et les des en un du une que pour est par qui dans avec sur pas au '
               || 'der die und den von zu das mit sich auf für ist im nicht dem ein eine als '
               || 'el y los se del las por con no su una para es al lo', ' ')]) AS n_stop_words,
           len([word FOR word IN words IF regexp_matches(word, '\p{Lu}{2}')]) AS n_capital_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s+\S')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.{3}|…)\s*$')]) AS n_ellipsis_lines
    FROM cut LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 20, 'too_short', NULL),
        if(100 * n_repeat_words > 30 * n_words, 'repeated_passages', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'word_length', NULL),
        if(4 * n_symbols > n_words, 'symbols', NULL),
        if(100 * n_stop_words < 3 * n_words, 'stop_words', NULL),
        if(2 * n_capital_words > n_words, 'shouting', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(10 * n_bullet_lines > 9 * n_lines, 'bullet_lines', NULL),
        if(2 * n_ellipsis_lines > n_lines, 'cut_lines', NULL)) AS broken
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, broken = '' AS kept, broken
FROM judged
