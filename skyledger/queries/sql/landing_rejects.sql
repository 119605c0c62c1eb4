-- uses: landing_lines
SELECT file_path, line_no, len(fields)::INT AS field_count, reason
FROM landing_lines WHERE reason IS NOT NULL AND (line_no <= 24 OR line <> '')
