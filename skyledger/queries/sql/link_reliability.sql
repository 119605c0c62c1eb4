-- uses: failed_crawls
SELECT id AS link_id, flag, count(c.fetched_at) AS crawls, count(f.fetched_at) AS failed_crawls,
       max(c.fetched_at) FILTER (f.fetched_at IS NULL) AS last_success_at,
       max(f.fetched_at) AS last_failure_at,
       CASE WHEN crawls = 0 THEN 'untried' WHEN last_failure_at IS NULL THEN 'reliable'
            WHEN last_failure_at = max(c.fetched_at) THEN 'failing' ELSE 'recovered' END AS state
FROM data_link
LEFT JOIN (SELECT DISTINCT link_id, fetched_at FROM fetched_pages) c ON c.link_id = id
LEFT JOIN failed_crawls f ON f.link_id = id AND f.fetched_at = c.fetched_at
GROUP BY id, flag
