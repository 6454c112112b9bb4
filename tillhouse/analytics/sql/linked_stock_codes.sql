WITH RECURSIVE names AS (
    SELECT DISTINCT stockcode, description FROM ${purchases} WHERE stockcode IS NOT NULL
), links AS (
    SELECT a.stockcode AS one, b.stockcode AS other
    FROM names a JOIN names b USING (description)
    WHERE trim(description, ' ') <> '' AND description <> 'NO DESCRIPTION'
), reached (stockcode, member) AS (
    SELECT stockcode, stockcode FROM names
    UNION
    SELECT stockcode, other FROM reached JOIN links ON one = member
)
SELECT stockcode, min(member) AS group_code, count(*) AS group_size FROM reached GROUP BY stockcode
