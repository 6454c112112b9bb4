WITH visits AS (
    SELECT customer_id, invoicedate
    FROM ${purchases}
    WHERE customer_id <> -1 AND invoicedate IS NOT NULL
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(invoicedate))::DATE AS cohort_month
        FROM visits
        GROUP BY customer_id
    )
)
SELECT cohort_month,
       date_diff('month', cohort_month, invoicedate)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size,
       active_customers / cohort_size AS retention
FROM visits JOIN members USING (customer_id)
GROUP BY 1, 2, 4
