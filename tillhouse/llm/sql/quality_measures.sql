WITH docs AS MATERIALIZED (
    SELECT number, doc_id, content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(content, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
               AS lines
    FROM ${folded_documents}
), runs AS (
    SELECT number, place, list(word) OVER following AS run
    FROM (SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW following AS (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    )
), repeated AS (
    SELECT number, place FROM runs WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY number, run) > 1
), covered AS (
    SELECT number, count(DISTINCT word) AS n
    FROM (SELECT number, unnest(range(place, place + 5)) AS word FROM repeated)
    GROUP BY number
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(content, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (number)
