SELECT * REPLACE (coalesce(TRY_CAST(trunc(customer_id) AS INTEGER), -1) AS customer_id)
FROM bronze_lines
