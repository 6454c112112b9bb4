SELECT * REPLACE (line_total::DOUBLE AS line_total) FROM ${exact_silver}
