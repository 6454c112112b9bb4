SELECT invoice_year, invoice_month, count(*) AS row_count, sum(line_total)::DOUBLE AS revenue
FROM ${exact_silver}
GROUP BY invoice_year, invoice_month
