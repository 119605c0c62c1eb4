-- uses: stream_landing_lines
SELECT row_number() OVER (ORDER BY file_path, line_no) AS id, * FROM stream_landing_lines
