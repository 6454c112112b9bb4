SELECT stockcode, description, total_revenue, rank_by_revenue FROM ${top_products}
