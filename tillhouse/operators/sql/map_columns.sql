SELECT invoice, stockcode AS stock_code, description, quantity, invoicedate AS invoice_date, price,
       customer_id, country
FROM bronze_lines
