-- uses: landing_lines
WITH files AS (
    SELECT file_path, id AS config_id, flag, status,
           (SELECT count(*) FROM landing_lines l
            WHERE l.file_path = f.file_path AND l.reason IS NULL) AS lines
    FROM landing_files f
    LEFT JOIN feed_config ON regexp_replace(file_path, '[^/]*$', '') = download_path || '/'
)
SELECT file_path, config_id,
       CASE WHEN config_id IS NULL THEN 'no_feed'
            WHEN NOT ends_with(file_path, '.csv') THEN 'not_csv'
            WHEN flag IS NOT TRUE THEN 'feed_off'
            WHEN status IS DISTINCT FROM 'CRAWLED' THEN 'waiting'
            WHEN lines = 0 THEN 'nothing_loaded' ELSE 'loaded' END AS fate,
       if(fate = 'loaded', lines, 0) AS loaded_lines
FROM files
