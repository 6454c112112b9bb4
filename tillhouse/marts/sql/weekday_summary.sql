SELECT day_name,
       ((2 * sum(round(daily_revenue * 100)::BIGINT) + count(*)) // (2 * count(*))) / 100
           AS avg_revenue,
       ((2 * sum(total_orders) + count(*)) // (2 * count(*)))::DOUBLE AS avg_orders
FROM ${daily_trends}
GROUP BY day_name, day_of_week
ORDER BY day_of_week NULLS LAST
