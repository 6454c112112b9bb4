SELECT country,
       coalesce(customer_segment, 'Anonymous') AS customer_segment,
       count(DISTINCT customer_id) AS customers,
       sum(cents) / 100 AS revenue,
       sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY country), 0) AS country_share
FROM ${sales} LEFT JOIN ${customer_metrics} USING (customer_id)
GROUP BY 1, 2
