WITH cancellations AS (
    SELECT DISTINCT invoice, stockcode, customer_id, invoicedate
    FROM ${filled_lines}
    WHERE starts_with(invoice, 'C')
      AND customer_id <> -1 AND stockcode IS NOT NULL AND invoicedate IS NOT NULL
)
SELECT c.*,
       p.invoice AS sale_invoice,
       p.invoicedate AS sale_date,
       p.price AS sale_price,
       (c.invoicedate::DATE - p.invoicedate::DATE)::INTEGER AS days_between
FROM cancellations c
LEFT JOIN ${purchases} p
    ON p.customer_id = c.customer_id AND p.stockcode = c.stockcode
   AND p.invoicedate <= c.invoicedate
QUALIFY row_number() OVER (
    PARTITION BY c.invoice, c.stockcode, c.customer_id, c.invoicedate
    ORDER BY p.invoicedate DESC, p.invoice DESC NULLS LAST, p.price DESC
) = 1
