WITH sales AS (
    SELECT *, date_trunc('month', invoicedate)::DATE AS sold FROM ${sales}
), snapshot_sales AS (
    SELECT * FROM (SELECT DISTINCT sold AS snapshot FROM sales) JOIN sales ON sold <= snapshot
), changes AS (
    SELECT *
    FROM ${scored_snapshots}
    QUALIFY customer_segment IS DISTINCT FROM
            lag(customer_segment) OVER (PARTITION BY customer_id ORDER BY snapshot)
)
SELECT customer_id,
       snapshot AS valid_from,
       lead(snapshot) OVER (PARTITION BY customer_id ORDER BY snapshot) AS valid_to,
       customer_segment
FROM changes
