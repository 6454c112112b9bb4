WITH visits AS (
    SELECT invoicedate::DATE AS sold, customer_id, sum(cents) AS cents
    FROM ${sales}
    WHERE invoicedate IS NOT NULL
    GROUP BY 1, 2
), calendar AS (
    SELECT unnest(generate_series(min(sold), max(sold), INTERVAL 1 DAY))::DATE AS date FROM visits
)
SELECT date,
       coalesce(sum(cents) FILTER (sold = date), 0) / 100 AS daily_revenue,
       coalesce(sum(cents) FILTER (sold > date - 7), 0) / 100 AS revenue_7d,
       coalesce(sum(cents) FILTER (sold > date - 28), 0) / 100 AS revenue_28d,
       coalesce(sum(cents) FILTER (year(sold) = year(date)), 0) / 100 AS revenue_ytd,
       count(DISTINCT customer_id) FILTER (sold > date - 28 AND customer_id <> -1) AS customers_28d
FROM calendar JOIN visits ON sold <= date
GROUP BY date
