SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY sum(cents) DESC, stockcode))::INTEGER
           AS position,
       stockcode,
       sum(quantity)::BIGINT AS units,
       sum(cents) / 100 AS revenue,
       sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY country), 0) AS revenue_share
FROM ${sales}
WHERE stockcode IS NOT NULL
GROUP BY country, stockcode
QUALIFY position <= 10
