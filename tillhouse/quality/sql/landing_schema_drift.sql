WITH headers AS (
    SELECT file_id,
           file_name,
           [regexp_replace(lower(name), '[ .-]', '_', 'g')
               FOR name IN string_split(header_line, field_sep)] AS names,
           ['invoice', 'stockcode', 'description', 'quantity', 'invoicedate', 'price',
            'customer_id', 'country'] AS expected
    FROM landing_files
    WHERE file_name LIKE '%.csv' AND header_line IS NOT NULL
), departures AS (
    SELECT *,
           list_sort([e FOR e IN expected IF NOT list_contains(names, e)]) AS missing_columns,
           list_sort(list_distinct([n FOR n IN names IF NOT list_contains(expected, n)]))
               AS extra_columns,
           list_sort(list_distinct([n FOR n IN names IF len([m FOR m IN names IF m = n]) > 1]))
               AS colliding_columns
    FROM headers
)
SELECT file_name,
       names AS normalized_columns,
       missing_columns,
       extra_columns,
       colliding_columns,
       CASE WHEN len(colliding_columns) > 0 THEN 'collision'
            WHEN len(missing_columns) > 0 THEN 'missing'
            WHEN len(extra_columns) > 0 THEN 'extra'
            WHEN names <> expected THEN 'reordered'
            ELSE 'ok'
       END AS status,
       (SELECT count(*) FROM ${delivered_lines} l WHERE l.file_id = d.file_id) AS line_count
FROM departures d
