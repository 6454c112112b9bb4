SELECT * FROM ${clean_lines} WHERE invoice IS NULL OR NOT starts_with(invoice, 'C')
