WITH lines AS (
    SELECT invoice, stockcode, invoicedate, price::VARCHAR::DECIMAL(28, 4) AS exact_price
    FROM ${purchases}
), medians AS (
    SELECT stockcode, list(exact_price ORDER BY exact_price)[(count(*) + 1) // 2] AS usual
    FROM lines
    GROUP BY stockcode
)
SELECT invoice,
       stockcode,
       invoicedate,
       exact_price::DOUBLE AS price,
       usual::DOUBLE AS median_price,
       if(exact_price > usual, 'high', 'low') AS direction
FROM lines JOIN medians USING (stockcode)
WHERE exact_price > 5 * usual OR 5 * exact_price < usual
