SELECT customer_id, recency_days, r_score FROM ${customer_metrics}
