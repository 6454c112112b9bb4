SELECT stockcode,
       line_count,
       price_count,
       if(abs(slope) < 1e-9, 0, slope) AS elasticity,
       if(abs(base) < 1e-9, 0, base) AS intercept
FROM (
    SELECT stockcode,
           count(*) AS line_count,
           count(DISTINCT price) AS price_count,
           regr_slope(ln(quantity), ln(price)) AS slope,
           regr_intercept(ln(quantity), ln(price)) AS base
    FROM ${sales}
    WHERE stockcode IS NOT NULL
    GROUP BY stockcode
)
WHERE line_count >= 30 AND price_count >= 2
