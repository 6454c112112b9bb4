SELECT * FROM ${add_revenue_per_customer} ORDER BY total_revenue DESC, country NULLS LAST LIMIT 5
