SELECT invoice_year,
       invoice_month,
       count(*) AS row_count,
       sum(round(line_total * 100)::BIGINT) / 100 AS revenue
FROM (
    SELECT invoice_year, invoice_month, line_total
    FROM ${silver_lines}
    WHERE invoice_year IS DISTINCT FROM 2023 OR invoice_month <> 12
    UNION ALL
    SELECT invoice_year, invoice_month, line_total
    FROM ${silver_from_copy}
    WHERE invoice_year = 2023 AND invoice_month = 12
)
GROUP BY invoice_year, invoice_month
