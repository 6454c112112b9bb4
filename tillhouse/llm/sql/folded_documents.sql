-- Each document with a number of its own, its text without nulls, and that with A to Z folded.
SELECT row_number() OVER (ORDER BY doc_id NULLS LAST, text) AS number,
       doc_id,
       coalesce(text, '') AS content,
       translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
FROM documents
