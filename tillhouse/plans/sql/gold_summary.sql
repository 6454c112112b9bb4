WITH sales AS ${sales}
SELECT 'sales_by_country' AS mart, count(DISTINCT [country]) AS row_count, 12 AS column_count,
       coalesce(sum(cents), 0) / 100 AS revenue
FROM sales
UNION ALL
SELECT 'top_products', count(DISTINCT [stockcode, description]), 11, coalesce(sum(cents), 0) / 100
FROM sales
UNION ALL
SELECT 'customer_metrics', count(DISTINCT customer_id), 15, coalesce(sum(cents), 0) / 100
FROM sales
WHERE customer_id <> -1
UNION ALL
SELECT 'daily_trends', count(DISTINCT [invoicedate::DATE]), 13, coalesce(sum(cents), 0) / 100
FROM sales
