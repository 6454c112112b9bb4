SELECT country,
       count(*) AS transactions,
       sum(cents) / 100 AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM ${sales}
GROUP BY country
ORDER BY total_revenue DESC, country NULLS LAST
LIMIT 10
