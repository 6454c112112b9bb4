SELECT name AS column_name,
       (cid + 1)::INTEGER AS position,
       CASE type WHEN 'VARCHAR' THEN 'string'
                 WHEN 'INTEGER' THEN 'int'
                 WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                 ELSE lower(type)
       END AS data_type,
       (SELECT count(*) FROM bronze_lines) AS row_count,
       (count(*) OVER ())::INTEGER AS column_count
FROM pragma_table_info('bronze_lines')
