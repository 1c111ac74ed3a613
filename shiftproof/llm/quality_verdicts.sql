WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words_covered
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), stop_words AS (
    SELECT regexp_extract_all('
        a and are as at be by for from have in is it not of on that the this to was with
        als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
        au avec dans de du en est et la le les par pas pour que qui sur un une
        al con del el es las lo los no para por se su una y', '\S+') AS known
), judged AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(words_covered, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        concat_ws(',',
            CASE WHEN n_words < 50 THEN 'too_short' END,
            CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words
                THEN 'odd_word_length' END,
            CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
            CASE WHEN len([w FOR w IN words IF regexp_matches(w, '\pL')]) < 0.7 * n_words
                THEN 'few_lettered_words' END,
            CASE WHEN len(regexp_extract_all(body, '\p{Lu}')) > 0.4 * word_chars
                THEN 'many_capitals' END,
            CASE WHEN len([w FOR w IN words IF list_contains(known, lower(w))]) < 0.02 * n_words
                THEN 'few_stop_words' END,
            CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
            CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
            CASE WHEN len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•][\s\v]')])
                > 0.9 * len(lines) THEN 'mostly_bullets' END,
            CASE WHEN len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')])
                > 0.3 * len(lines) THEN 'many_cut_lines' END
        ) AS failed_rules
    FROM parts LEFT JOIN covered USING (doc_id), stop_words
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM judged
