-- uses: stream_landing_lines
SELECT * FROM stream_landing_lines
