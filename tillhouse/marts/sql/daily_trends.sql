SELECT date,
       count(DISTINCT invoice) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_items,
       sum(cents) / 100 AS daily_revenue,
       ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100 AS avg_order_value,
       count(DISTINCT stockcode) AS unique_products_sold,
       count(DISTINCT country) AS countries_with_orders,
       (dayofweek(date) + 1)::INTEGER AS day_of_week,
       dayname(date) AS day_name,
       month(date)::INTEGER AS month,
       year(date)::INTEGER AS year
FROM (SELECT *, invoicedate::DATE AS date FROM ${sales})
GROUP BY date
ORDER BY date NULLS LAST
