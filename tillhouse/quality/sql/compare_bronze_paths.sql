SELECT * EXCLUDE (path),
       count(*) FILTER (path = 'bronze') AS bronze_count,
       count(*) FILTER (path = 'copy') AS copied_count
FROM (
    SELECT COLUMNS('^[a-z]'), 'bronze' AS path FROM bronze_lines
    UNION ALL
    SELECT *, 'copy' FROM copied_lines
)
WHERE invoicedate::DATE IN (SELECT invoice_date::DATE FROM copied_lines)
GROUP BY ALL
HAVING bronze_count <> copied_count
