WITH gaps AS (
    SELECT *, (sold - lag(sold) OVER (PARTITION BY customer_id ORDER BY sold))::INTEGER AS gap
    FROM (
        SELECT DISTINCT customer_id, invoicedate::DATE AS sold
        FROM ${purchases}
        WHERE customer_id <> -1 AND invoicedate IS NOT NULL
    )
)
SELECT customer_id,
       count(*) AS purchase_days,
       max(sold) AS last_purchase_date,
       avg(gap) AS mean_gap_days,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_days,
       max(gap) AS max_gap_days
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 2
