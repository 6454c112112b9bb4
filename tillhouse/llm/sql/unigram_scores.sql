-- Needs a function crc32 of text. The end of a document is the token ' ', which no word can be.
WITH tokens AS MATERIALIZED (
    SELECT number, doc_id,
           coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
           unnest(list_append(regexp_extract_all(folded, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM ${folded_documents}
), counts AS MATERIALIZED (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id,
       held_out,
       count(*) AS n_tokens,
       count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10(coalesce(c, 0) + 1))
           - count(*) * (SELECT log10(coalesce(sum(c), 0) + count(*) + 1) FROM counts) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY number, doc_id, held_out
