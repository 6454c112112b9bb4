WITH placed AS (
    SELECT file_id, rank() OVER (PARTITION BY line_text ORDER BY modified_at, file_name) AS place
    FROM ${delivered_lines}
)
SELECT file_name,
       count(place) AS line_count,
       count(*) FILTER (place > 1) AS seen_lines,
       line_count > 0 AND line_count = seen_lines AS is_redelivery
FROM landing_files LEFT JOIN placed USING (file_id)
GROUP BY file_name
