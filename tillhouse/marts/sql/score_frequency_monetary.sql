SELECT customer_id, frequency, monetary_value, f_score, m_score FROM ${customer_metrics}
