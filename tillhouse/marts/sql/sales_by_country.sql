-- (2 * total + n) // (2 * n) is the mean of whole numbers, rounded half-up.
SELECT country,
       count(invoice) AS total_transactions,
       count(DISTINCT invoice) AS unique_invoices,
       count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_items_sold,
       sum(cents) / 100 AS total_revenue,
       ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100 AS avg_transaction_value,
       ((200 * sum(quantity) + count(*)) // (2 * count(*))) / 100 AS avg_items_per_transaction,
       min(invoicedate) AS first_purchase_date,
       max(invoicedate) AS last_purchase_date,
       ((2 * sum(cents) + unique_customers) // (2 * unique_customers)) / 100 AS revenue_per_customer
FROM ${sales}
GROUP BY country
ORDER BY total_revenue DESC, country NULLS LAST
