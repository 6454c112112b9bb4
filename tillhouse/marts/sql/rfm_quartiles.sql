WITH customers AS ${customer_rfm}, measures AS (
    SELECT 'recency_days' AS measure, count(recency_days) AS n,
           list(recency_days::DOUBLE ORDER BY recency_days NULLS LAST) AS ascending
    FROM customers
    UNION ALL
    SELECT 'frequency', count(*), list(frequency::DOUBLE ORDER BY frequency) FROM customers
    UNION ALL
    SELECT 'monetary_value', count(*), list(monetary_value ORDER BY monetary_value) FROM customers
)
SELECT measure,
       n AS customers,
       ascending[(n + 3) // 4] AS q1,
       ascending[(n + 1) // 2] AS q2,
       ascending[(3 * n + 3) // 4] AS q3,
       ${latest_sale} AS as_of
FROM measures
