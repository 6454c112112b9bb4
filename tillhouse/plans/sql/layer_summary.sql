SELECT 'bronze' AS table_name, 'bronze' AS layer, count(*) AS row_count, 11 AS column_count,
       NULL::DOUBLE AS revenue
FROM bronze_lines
UNION ALL
SELECT 'silver', 'silver', count(*), 19, coalesce(sum(line_total), 0)::DOUBLE FROM ${exact_silver}
UNION ALL
SELECT mart, 'gold', row_count, column_count, revenue FROM ${gold_summary}
