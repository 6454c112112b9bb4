WITH items AS (
    SELECT *,
           count(*) OVER (PARTITION BY stockcode) AS with_code,
           count(DISTINCT invoice) OVER () AS n
    FROM ${basket_items}
)
SELECT a.stockcode AS stockcode_a,
       b.stockcode AS stockcode_b,
       count(*) AS baskets,
       count(*) / a.n AS support,
       count(*) / a.with_code AS confidence_a,
       count(*) / b.with_code AS confidence_b,
       count(*) * a.n / (a.with_code * b.with_code) AS lift
FROM items a JOIN items b ON a.invoice = b.invoice AND a.stockcode < b.stockcode
GROUP BY a.stockcode, b.stockcode, a.n, a.with_code, b.with_code
HAVING count(*) >= 5
