WITH months AS (
    SELECT country, date_trunc('month', invoicedate)::DATE AS month_start, sum(cents) AS cents
    FROM ${sales}
    WHERE invoicedate IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.country,
       m.month_start,
       m.cents / 100 AS revenue,
       m.cents / nullif(sum(m.cents) OVER (PARTITION BY m.month_start), 0) AS month_share,
       m.cents / nullif(last_month.cents, 0) AS month_ratio,
       m.cents / nullif(last_year.cents, 0) AS year_ratio
FROM months m
LEFT JOIN months last_month
    ON last_month.country IS NOT DISTINCT FROM m.country
   AND last_month.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months last_year
    ON last_year.country IS NOT DISTINCT FROM m.country
   AND last_year.month_start = m.month_start - INTERVAL 12 MONTH
