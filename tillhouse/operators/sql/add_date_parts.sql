SELECT *,
       year(invoicedate)::INTEGER AS invoice_year,
       month(invoicedate)::INTEGER AS invoice_month,
       day(invoicedate)::INTEGER AS invoice_day,
       hour(invoicedate)::INTEGER AS invoice_hour,
       (dayofweek(invoicedate) + 1)::INTEGER AS day_of_week
FROM bronze_lines
