SELECT DISTINCT * FROM bronze_lines
