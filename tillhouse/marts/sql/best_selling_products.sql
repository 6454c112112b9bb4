SELECT * FROM ${top_products} ORDER BY rank_by_revenue, stockcode NULLS LAST, description LIMIT 20
