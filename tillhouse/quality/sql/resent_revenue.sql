WITH numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY invoice, stockcode, description, quantity, invoicedate, price,
                            customer_id, country
           ) > 1 AS resent
    FROM ${sales}
)
SELECT date_trunc('month', invoicedate)::DATE AS month_start,
       sum(cents) / 100 AS published_revenue,
       count(*) FILTER (resent) AS resent_lines,
       sum(if(resent, cents, 0)) / 100 AS resent_revenue,
       sum(if(resent, cents, 0)) / nullif(sum(cents), 0) AS resent_share
FROM numbered
GROUP BY 1
