SELECT bronze_rows,
       silver_rows,
       bronze_rows - silver_rows AS reduction,
       ((2000 * reduction + bronze_rows) // nullif(2 * bronze_rows, 0)) / 10 AS reduction_pct,
       8 AS added_column_count,
       ['line_total', 'invoice_year', 'invoice_month', 'invoice_day', 'invoice_hour', 'day_of_week',
        'is_cancelled', '_silver_timestamp'] AS added_columns
FROM ${cleaning_funnel}
