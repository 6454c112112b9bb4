SELECT stockcode,
       description,
       sum(quantity)::BIGINT AS total_quantity_sold,
       sum(cents) / 100 AS total_revenue,
       count(DISTINCT invoice) AS times_purchased,
       count(DISTINCT customer_id) AS unique_buyers,
       ((sum(ticks) + 50 * count(*)) // (100 * count(*))) / 100 AS avg_price,
       count(DISTINCT country) AS countries_sold
FROM (SELECT *, (price::VARCHAR::DECIMAL(28, 4) * 10000)::HUGEINT AS ticks FROM ${sales})
GROUP BY stockcode, description
