WITH snapshot_sales AS (SELECT 'now' AS snapshot, * FROM ${sales})
SELECT * EXCLUDE (snapshot) FROM ${scored_snapshots}
