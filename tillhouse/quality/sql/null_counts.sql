SELECT count(*) - count(COLUMNS('^[a-z]')) FROM bronze_lines
