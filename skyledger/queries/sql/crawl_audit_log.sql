-- uses: failed_crawls
SELECT 'CRAWL' AS activity_type, 'Get data from web' AS description, 1::BIGINT AS config_id, *
FROM (
    SELECT 'ERR' AS status, 'Error with link at id is' || link_id AS error_detail,
           link_id, fetched_at
    FROM failed_crawls JOIN data_link ON id = link_id AND flag
    UNION ALL
    SELECT 'SUCCESS', '', NULL, NULL
)
