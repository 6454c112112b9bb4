SELECT *, round(quantity * price::VARCHAR::DECIMAL(28, 4), 2)::DOUBLE AS line_total
FROM ${filter_valid_lines}
