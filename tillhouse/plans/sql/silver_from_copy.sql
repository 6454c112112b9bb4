WITH bronze_lines AS (
    SELECT * RENAME (stock_code AS stockcode, invoice_date AS invoicedate) FROM copied_lines
)
SELECT * FROM ${silver_lines}
