SELECT *, coalesce(starts_with(invoice, 'C'), false) AS is_cancelled FROM bronze_lines
