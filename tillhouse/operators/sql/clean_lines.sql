SELECT * FROM ${filled_lines} WHERE quantity > 0 AND price > 0 AND isfinite(price)
