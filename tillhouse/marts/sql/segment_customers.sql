SELECT customer_id, rfm_score, customer_segment FROM ${customer_metrics}
