SELECT * FROM ${exclude_cancelled} WHERE customer_id <> -1
