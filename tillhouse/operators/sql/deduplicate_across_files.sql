SELECT *,
       count(*) OVER line AS copies,
       count(DISTINCT _source_file) OVER line AS files
FROM ${clean_lines}
WINDOW line AS (
    PARTITION BY invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
)
QUALIFY row_number() OVER (line ORDER BY _ingestion_timestamp, _source_file, _ingestion_date) = 1
