WITH years AS (
    SELECT stockcode, invoice_year, sum(quantity)::BIGINT AS units, sum(cents)::BIGINT AS cents
    FROM ${sales}
    WHERE invoicedate IS NOT NULL
    GROUP BY stockcode, invoice_year
), products AS (
    SELECT coalesce(present.invoice_year, past.invoice_year + 1) AS invoice_year,
           present.cents,
           past.cents AS old_cents,
           floor(past.cents / past.units * present.units + 0.5)::BIGINT AS at_old_price
    FROM years present
    FULL JOIN years past
        ON past.stockcode IS NOT DISTINCT FROM present.stockcode
       AND past.invoice_year + 1 = present.invoice_year
)
SELECT invoice_year,
       sum(old_cents) / 100 AS previous_revenue,
       coalesce(sum(at_old_price - old_cents), 0) / 100 AS volume_effect,
       coalesce(sum(cents - at_old_price), 0) / 100 AS price_effect,
       coalesce(sum(cents) FILTER (old_cents IS NULL), 0) / 100 AS new_products,
       coalesce(-sum(old_cents) FILTER (cents IS NULL), 0) / 100 AS dropped_products,
       sum(cents) / 100 AS revenue
FROM products
GROUP BY invoice_year
HAVING count(cents) > 0 AND count(old_cents) > 0
