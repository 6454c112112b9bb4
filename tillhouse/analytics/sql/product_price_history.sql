WITH daily AS (
    SELECT stockcode, sold, price
    FROM (SELECT *, invoicedate::DATE AS sold FROM ${purchases})
    WHERE stockcode IS NOT NULL AND sold IS NOT NULL
    GROUP BY stockcode, sold, price
    QUALIFY row_number() OVER (PARTITION BY stockcode, sold ORDER BY count(*) DESC, price DESC) = 1
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY stockcode ORDER BY sold)
               - row_number() OVER (PARTITION BY stockcode, price ORDER BY sold) AS run
    FROM daily
)
SELECT stockcode,
       min(sold) AS valid_from,
       lead(min(sold)) OVER (PARTITION BY stockcode ORDER BY min(sold)) AS valid_to,
       price,
       count(*) AS selling_days
FROM runs
GROUP BY stockcode, price, run
