SELECT date_trunc('month', invoicedate)::DATE AS month_start,
       country,
       sum(if(cancelled, 0, amount))::DOUBLE AS gross_revenue,
       sum(if(cancelled, amount, 0))::DOUBLE AS cancelled_revenue,
       sum(if(cancelled, -amount, amount))::DOUBLE AS net_revenue
FROM ${stock_movements}
GROUP BY 1, 2
