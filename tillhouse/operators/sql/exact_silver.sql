-- The silver lines, with line_total as a decimal.
SELECT *,
       round(quantity * price::VARCHAR::DECIMAL(28, 4), 2) AS line_total,
       year(invoicedate)::INTEGER AS invoice_year,
       month(invoicedate)::INTEGER AS invoice_month,
       day(invoicedate)::INTEGER AS invoice_day,
       hour(invoicedate)::INTEGER AS invoice_hour,
       (dayofweek(invoicedate) + 1)::INTEGER AS day_of_week,
       coalesce(starts_with(invoice, 'C'), false) AS is_cancelled
FROM (SELECT DISTINCT * FROM ${clean_lines})
