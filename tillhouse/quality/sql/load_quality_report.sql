WITH timed AS (
    SELECT *,
           row(invoice, stockcode, description, quantity, invoicedate, price, customer_id, country)
               AS line,
           min(_ingestion_timestamp) OVER (PARTITION BY _source_file) AS loaded_at,
           _ingestion_date - invoicedate::DATE AS delay
    FROM bronze_lines
), ordered AS (
    SELECT *, rank() OVER (PARTITION BY line ORDER BY loaded_at, _source_file) AS place FROM timed
)
SELECT _source_file,
       loaded_at,
       count(*) AS row_count,
       count(*) - count(*) FILTER (quantity > 0 AND price > 0 AND isfinite(price)) AS invalid_rows,
       count(*) - count(customer_id) AS anonymous_rows,
       count(*) - count(DISTINCT line) AS duplicate_rows,
       count(*) FILTER (place > 1) AS resent_rows,
       count(*) FILTER (delay > 1) AS late_rows,
       max(delay)::INTEGER AS max_delay_days
FROM ordered
GROUP BY _source_file, loaded_at
