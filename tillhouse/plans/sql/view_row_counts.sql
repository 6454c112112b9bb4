SELECT table_name || if(layer = 'gold', '', '_online_retail') AS table_name, row_count
FROM ${layer_summary}
