-- Every basket's frequent subsets, each grown from the one without its last code.
WITH RECURSIVE items AS (
    SELECT *, count(DISTINCT invoice) OVER () AS n FROM ${basket_items}
), subsets (invoice, stockcodes, n) AS (
    SELECT invoice, [stockcode], n
    FROM items
    QUALIFY count(*) OVER (PARTITION BY stockcode) >= greatest(10, n / 500)
    UNION ALL
    SELECT s.invoice, list_append(stockcodes, stockcode), s.n
    FROM subsets s JOIN items i ON i.invoice = s.invoice AND stockcode > stockcodes[-1]
    QUALIFY count(*) OVER (PARTITION BY stockcodes, stockcode) >= greatest(10, s.n / 500)
)
SELECT stockcodes,
       len(stockcodes)::INTEGER AS set_size,
       count(*) AS baskets,
       count(*) / n AS support
FROM subsets
WHERE len(stockcodes) >= 2
GROUP BY stockcodes, n
