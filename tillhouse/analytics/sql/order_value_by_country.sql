WITH orders AS (
    SELECT country, sum(cents) AS cents, count(*) AS lines
    FROM ${sales}
    WHERE invoice IS NOT NULL
    GROUP BY country, invoice
)
SELECT country,
       count(*) AS orders,
       ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100 AS avg_order_value,
       list(cents ORDER BY cents)[(count(*) + 1) // 2] / 100 AS median_order_value,
       list(cents ORDER BY cents)[(9 * count(*) + 9) // 10] / 100 AS p90_order_value,
       max(cents) / 100 AS max_order_value,
       ((200 * sum(lines) + count(*)) // (2 * count(*))) / 100 AS avg_lines
FROM orders
GROUP BY country
