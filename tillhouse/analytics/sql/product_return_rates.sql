SELECT stockcode,
       coalesce(sum(units) FILTER (NOT cancelled), 0)::BIGINT AS units_sold,
       coalesce(sum(units) FILTER (cancelled), 0)::BIGINT AS units_cancelled,
       count(DISTINCT invoice) FILTER (cancelled) AS cancelling_invoices,
       units_cancelled / nullif(units_sold, 0) AS return_rate
FROM ${stock_movements}
WHERE stockcode IS NOT NULL
GROUP BY stockcode
