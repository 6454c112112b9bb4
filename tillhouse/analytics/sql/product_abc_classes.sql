WITH products AS (
    SELECT stockcode,
           sum(cents) AS own,
           row_number() OVER by_revenue AS position,
           sum(sum(cents)) OVER by_revenue AS so_far,
           sum(sum(cents)) OVER () AS total
    FROM ${sales}
    WHERE stockcode IS NOT NULL
    GROUP BY stockcode
    WINDOW by_revenue AS (ORDER BY sum(cents) DESC, stockcode)
)
SELECT stockcode,
       own / 100 AS revenue,
       position,
       so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN 100 * (so_far - own) < 80 * total THEN 'A'
            WHEN 100 * (so_far - own) < 95 * total THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM products
