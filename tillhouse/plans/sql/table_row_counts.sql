SELECT if(layer = 'gold', 'gold_', '') || table_name AS table_name, row_count FROM ${layer_summary}
