SELECT customer_segment, count(*) AS count
FROM ${customer_metrics}
GROUP BY customer_segment
ORDER BY count DESC, customer_segment
