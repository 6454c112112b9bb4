SELECT invoicedate::DATE AS date,
       count(DISTINCT invoice) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_items,
       sum(cents) / 100 AS daily_revenue,
       max(CASE WHEN _ingestion_date < DATE '2023-12-01' THEN 0
                WHEN _ingestion_date < DATE '2023-12-16' THEN 1
                ELSE 2
           END) AS last_round
FROM ${sales}
GROUP BY 1
