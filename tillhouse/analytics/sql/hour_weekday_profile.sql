SELECT day_of_week,
       invoice_hour,
       count(*) AS line_count,
       count(DISTINCT invoice) AS orders,
       sum(cents) / 100 AS revenue,
       sum(cents) / nullif(sum(sum(cents)) OVER (), 0) AS revenue_share
FROM ${sales}
WHERE invoicedate IS NOT NULL
GROUP BY day_of_week, invoice_hour
