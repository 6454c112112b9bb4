SELECT bronze_rows,
       bronze_rows - valid_rows AS invalid_rows,
       valid_rows,
       anonymous_rows,
       valid_rows - silver_rows AS duplicates_removed,
       silver_rows
FROM (
    SELECT (SELECT count(*) FROM bronze_lines) AS bronze_rows,
           count(*) AS valid_rows,
           count(*) - count(customer_id) AS anonymous_rows,
           (SELECT count(*) FROM ${exact_silver}) AS silver_rows
    FROM ${filter_valid_lines}
)
