WITH sales AS ${sales}, snapshot_sales AS (
    SELECT 'now' AS snapshot, * FROM sales
    UNION ALL
    SELECT 'then', * FROM sales WHERE invoicedate < TIMESTAMP '2023-07-01'
), scored AS ${scored_snapshots}
SELECT coalesce(earlier.customer_segment, 'New') AS from_segment,
       present.customer_segment AS to_segment,
       count(*) AS customers,
       sum(round(present.monetary_value * 100)::BIGINT) / 100 AS monetary_value
FROM scored present
LEFT JOIN scored earlier ON earlier.customer_id = present.customer_id AND earlier.snapshot = 'then'
WHERE present.snapshot = 'now'
GROUP BY 1, 2
