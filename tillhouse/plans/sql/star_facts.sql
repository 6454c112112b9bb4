-- Members are numbered by the load that first brings them, and then in their own order.
WITH loaded AS (
    SELECT *, invoicedate::DATE AS date, _ingestion_date >= DATE '2023-07-01' AS late FROM ${sales}
), firsts AS (
    SELECT *,
           min(late) OVER (PARTITION BY stockcode, description) AS product_late,
           min(late) OVER (PARTITION BY customer_id) AS customer_late,
           min(late) OVER (PARTITION BY country) AS country_late,
           min(late) OVER (PARTITION BY date) AS date_late
    FROM loaded
)
SELECT dense_rank() OVER (ORDER BY product_late, stockcode NULLS FIRST, description) AS product_key,
       dense_rank() OVER (ORDER BY customer_late, customer_id) AS customer_key,
       dense_rank() OVER (ORDER BY country_late, country NULLS FIRST) AS country_key,
       dense_rank() OVER (ORDER BY date_late, date NULLS FIRST) AS date_key,
       invoice, stockcode, description, customer_id, country, date, quantity, price,
       line_total::DOUBLE AS line_total
FROM firsts
