-- uses: landing_lines
WITH due AS (
    SELECT id, download_path FROM feed_config WHERE flag AND status = 'CRAWLED'
), counted AS (
    SELECT due.id, count(DISTINCT f.file_path) AS files,
           count(l.line_no) FILTER (l.reason IS NULL) AS loaded, count(l.reason) AS rejected
    FROM due
    LEFT JOIN landing_files f
      ON ends_with(f.file_path, '.csv')
      AND regexp_replace(f.file_path, '[^/]*$', '') = download_path || '/'
    LEFT JOIN landing_lines l ON l.file_path = f.file_path AND l.line_no <= 24
    GROUP BY due.id
)
SELECT id AS config_id,
       CASE WHEN files > 0 THEN 'EXTRACTED' WHEN files = 0 THEN 'ERR' ELSE status END AS status,
       coalesce(files, 0) AS file_count, coalesce(loaded, 0) AS loaded_lines,
       coalesce(rejected, 0) AS rejected_lines
FROM feed_config LEFT JOIN counted USING (id)
