SELECT country, total_revenue, unique_customers, revenue_per_customer FROM ${sales_by_country}
