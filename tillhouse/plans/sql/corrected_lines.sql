WITH winners AS ${latest_changes}
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       NULL::BIGINT AS change_id
FROM ${exact_silver} ANTI JOIN winners USING (invoice, stockcode)
UNION ALL
SELECT invoice, stockcode, coalesce(description, 'NO DESCRIPTION'), quantity, invoicedate, price,
       coalesce(TRY_CAST(trunc(customer_id) AS INTEGER), -1), country, change_id
FROM winners
WHERE change_type = 'upsert'
