SELECT *,
       abs(quantity::BIGINT) AS units,
       round(units::DECIMAL(10, 0) * price::VARCHAR::DECIMAL(28, 4), 2) AS amount
FROM (
    SELECT DISTINCT *, coalesce(starts_with(invoice, 'C'), false) AS cancelled
    FROM ${filled_lines}
    WHERE price > 0 AND isfinite(price)
)
WHERE if(cancelled, quantity <> 0, quantity > 0)
