SELECT *,
       (rank() OVER (ORDER BY total_quantity_sold DESC))::INTEGER AS rank_by_quantity,
       (rank() OVER (ORDER BY total_revenue DESC))::INTEGER AS rank_by_revenue
FROM ${product_metrics}
ORDER BY rank_by_revenue, stockcode NULLS LAST, description
