SELECT customer_segment,
       count(*) AS customers,
       ((2 * sum(round(monetary_value * 100)::BIGINT) + count(*)) // (2 * count(*))) / 100
           AS avg_value,
       ((20 * sum(frequency) + count(*)) // (2 * count(*))) / 10 AS avg_frequency
FROM ${customer_metrics}
GROUP BY customer_segment
ORDER BY avg_value DESC, customer_segment
