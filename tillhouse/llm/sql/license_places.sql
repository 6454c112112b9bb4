WITH phrases(phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
           (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), docs AS MATERIALIZED (
    SELECT number, doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ${folded_documents}
), runs AS (
    SELECT number, place, list(word) OVER following AS run
    FROM (SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW following AS (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    )
), places AS (
    SELECT number, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM runs JOIN phrases ON run[1] = phrase[1] AND run[:len(phrase)] = phrase
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM docs LEFT JOIN places USING (number)
