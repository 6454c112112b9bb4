SELECT * FROM ${silver_lines} WHERE NOT is_cancelled
