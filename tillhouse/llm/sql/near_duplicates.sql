WITH RECURSIVE docs AS MATERIALIZED (
    SELECT number, doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
    FROM ${folded_documents}
), shingles AS MATERIALIZED (
    SELECT DISTINCT number, string_agg(word, ' ') OVER following AS shingle
    FROM (SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW following AS (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    )
    QUALIFY place = 0 OR count(*) OVER following = 4
), sizes AS MATERIALIZED (
    SELECT number, count(*) AS n FROM shingles GROUP BY number
), shared AS (
    SELECT x.number AS a, y.number AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes x ON x.number = a JOIN sizes y ON y.number = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reached(number, other) AS (
    SELECT number, number FROM docs
    UNION
    SELECT number, b FROM reached JOIN links ON other = a
), firsts AS (
    SELECT number, min(other) AS leader FROM reached GROUP BY number
)
SELECT docs.doc_id, coalesce(n, 0) AS n_shingles, leaders.doc_id AS component_id,
       docs.number = leader AS kept
FROM docs
JOIN firsts USING (number)
LEFT JOIN sizes USING (number)
JOIN docs leaders ON leaders.number = leader
