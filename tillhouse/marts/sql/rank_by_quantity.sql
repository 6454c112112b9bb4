SELECT stockcode, description, total_quantity_sold, rank_by_quantity FROM ${top_products}
