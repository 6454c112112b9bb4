SELECT CASE grouping(invoice_year, invoice_month, country)
           WHEN 0 THEN 'country' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
       END AS level,
       invoice_year,
       invoice_month,
       country,
       sum(cents) / 100 AS revenue,
       count(DISTINCT invoice) AS orders,
       count(DISTINCT customer_id) AS customers
FROM ${sales}
GROUP BY ROLLUP (invoice_year, invoice_month, country)
HAVING count(*) > 0
