SELECT *, total_rows - distinct_rows AS duplicate_rows
FROM (
    SELECT (SELECT count(*) FROM bronze_lines) AS total_rows,
           (SELECT count(*) FROM ${deduplicate}) AS distinct_rows
)
