SELECT _ingestion_timestamp, _source_file, invoice, stockcode, quantity
FROM bronze_lines
ORDER BY 1 DESC, 2, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST
LIMIT 10
