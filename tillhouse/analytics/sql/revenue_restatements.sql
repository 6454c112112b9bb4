SELECT invoicedate::DATE AS date,
       coalesce(sum(cents) FILTER (NOT late), 0) / 100 AS first_revenue,
       sum(cents) FILTER (late) / 100 AS late_revenue,
       count(*) FILTER (late) AS late_lines,
       sum(cents) / 100 AS final_revenue,
       max(_ingestion_date) AS settled_on
FROM (SELECT *, _ingestion_date > invoicedate::DATE + 1 AS late FROM ${sales})
GROUP BY 1
HAVING bool_or(late)
