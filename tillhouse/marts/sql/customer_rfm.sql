SELECT * EXCLUDE (r_score, f_score, m_score, rfm_score, customer_segment) FROM ${customer_metrics}
