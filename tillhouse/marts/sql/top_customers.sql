SELECT * FROM ${customer_metrics} ORDER BY monetary_value DESC, customer_id LIMIT 20
