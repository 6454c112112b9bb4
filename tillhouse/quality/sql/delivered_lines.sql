-- The non-blank lines that belong to a file.
SELECT *
FROM landing_files JOIN landing_lines USING (file_id)
WHERE header_line IS NOT NULL AND trim(line_text, ' ') <> ''
