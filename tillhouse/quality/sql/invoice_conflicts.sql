SELECT invoice,
       count(*) AS line_count,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT [country]) AS countries,
       count(DISTINCT [invoicedate::DATE]) AS days
FROM ${fill_customer_id}
WHERE invoice IS NOT NULL
GROUP BY invoice
HAVING customers > 1 OR countries > 1 OR days > 1
