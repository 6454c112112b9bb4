SELECT *, (SELECT max(_ingestion_timestamp) FROM bronze_lines) AS _silver_timestamp
FROM ${silver_lines}
