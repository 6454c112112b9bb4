SELECT *, (line_total * 100)::HUGEINT AS cents FROM ${exact_silver} WHERE NOT is_cancelled
