WITH spend AS (
    SELECT customer_id,
           date_trunc('month', invoicedate)::DATE AS month,
           sum(cents) AS cents,
           min(month) OVER (PARTITION BY customer_id) AS first_month
    FROM ${sales}
    WHERE customer_id <> -1 AND invoicedate IS NOT NULL
    GROUP BY 1, 2
)
SELECT coalesce(present.month, (past.month + INTERVAL 1 MONTH)::DATE) AS month_start,
       CASE WHEN present.month IS NULL THEN 'lapsed'
            WHEN past.month IS NOT NULL THEN 'retained'
            WHEN present.month = present.first_month THEN 'new'
            ELSE 'returned'
       END AS status,
       count(*) AS customers,
       sum(coalesce(present.cents, past.cents)) / 100 AS revenue
FROM spend present
FULL JOIN spend past
    ON past.customer_id = present.customer_id AND past.month + INTERVAL 1 MONTH = present.month
WHERE month_start <= (SELECT max(month) FROM spend)
GROUP BY 1, 2
