-- Measures, scores and segments per snapshot and customer. The statement that includes this one
-- defines snapshot_sales: the sales, once for each snapshot that counts them.
WITH measures AS (
    SELECT snapshot,
           customer_id,
           ((max(max(invoicedate)) OVER (PARTITION BY snapshot))::DATE
               - max(invoicedate)::DATE)::INTEGER AS recency_days,
           count(DISTINCT invoice) AS frequency,
           sum(cents) / 100 AS monetary_value,
           count(*) AS total_items_purchased,
           ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100 AS avg_order_value,
           min(invoicedate) AS first_purchase,
           max(invoicedate) AS last_purchase,
           count(DISTINCT country) AS countries_purchased_from
    FROM snapshot_sales
    GROUP BY snapshot, customer_id
), cuts AS (
    SELECT snapshot,
           quantile_disc(recency_days, [0.25, 0.5, 0.75]) AS r,
           quantile_disc(frequency, [0.25, 0.5, 0.75]) AS f,
           quantile_disc(monetary_value, [0.25, 0.5, 0.75]) AS m
    FROM measures
    WHERE customer_id <> -1
    GROUP BY snapshot
), scores AS (
    SELECT measures.*,
           1 + len([cut FOR cut IN coalesce(r, []) IF cut >= recency_days])::INTEGER AS r_score,
           1 + len([cut FOR cut IN f IF cut <= frequency])::INTEGER AS f_score,
           1 + len([cut FOR cut IN m IF cut <= monetary_value])::INTEGER AS m_score
    FROM measures JOIN cuts USING (snapshot)
    WHERE customer_id <> -1
)
SELECT *,
       r_score + f_score + m_score AS rfm_score,
       CASE WHEN rfm_score = 3 THEN 'Lost'
            WHEN rfm_score IN (4, 5) THEN 'At Risk'
            WHEN rfm_score IN (6, 7) THEN 'Potential Loyalists'
            WHEN rfm_score IN (8, 9) THEN 'Loyal Customers'
            WHEN rfm_score IN (10, 11, 12) THEN 'Champions'
       END AS customer_segment
FROM scores
