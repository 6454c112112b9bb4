SELECT * REPLACE (coalesce(description, 'NO DESCRIPTION') AS description) FROM bronze_lines
