WITH tidy AS (
    SELECT translate(trim(COLUMNS('stockcode|description'), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
           invoicedate
    FROM ${purchases}
), named AS (
    SELECT *,
           nullif(nullif(description, ''), 'NO DESCRIPTION') AS name,
           count(*) OVER (PARTITION BY stockcode, description) AS uses
    FROM tidy
    WHERE stockcode <> ''
)
SELECT stockcode,
       first(name ORDER BY name IS NULL, uses DESC, name) AS description,
       count(DISTINCT name) AS name_count,
       count(*) AS line_count,
       min(invoicedate) AS first_sold,
       max(invoicedate) AS last_sold
FROM named
GROUP BY stockcode
