WITH writes (table_name, version, operation, rows_written) AS (
    SELECT 'bronze', 0::BIGINT, 'OVERWRITE', count(*)
    FROM bronze_lines
    WHERE _ingestion_date < DATE '2023-01-01'
    UNION ALL
    SELECT 'bronze', 1, 'APPEND', count(*)
    FROM bronze_lines
    WHERE _ingestion_date >= DATE '2023-01-01' AND _ingestion_date < DATE '2023-07-01'
    UNION ALL
    SELECT 'bronze', 2, 'APPEND', count(*)
    FROM bronze_lines
    WHERE _ingestion_date >= DATE '2023-07-01'
    UNION ALL
    SELECT 'silver', unnest([0, 1]), unnest(['OVERWRITE', 'COMPACT']), count(*)
    FROM ${exact_silver}
)
SELECT * FROM writes ORDER BY table_name, version DESC
