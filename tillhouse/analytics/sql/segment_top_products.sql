WITH products AS (
    SELECT coalesce(customer_segment, 'Anonymous') AS customer_segment,
           stockcode,
           sum(cents) / 100 AS revenue,
           count(DISTINCT customer_id) AS buyers
    FROM ${sales} LEFT JOIN ${customer_metrics} USING (customer_id)
    WHERE stockcode IS NOT NULL
    GROUP BY 1, 2
)
SELECT customer_segment,
       (row_number() OVER (PARTITION BY customer_segment ORDER BY revenue DESC, stockcode))::INTEGER
           AS position,
       stockcode,
       revenue,
       buyers
FROM products
QUALIFY position <= 10
