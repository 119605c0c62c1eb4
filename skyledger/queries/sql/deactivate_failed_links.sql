-- uses: failed_crawls
SELECT id, link, CASE WHEN flag AND count(link_id) > 0 THEN false ELSE flag END AS flag,
       count(link_id) AS failed_crawls
FROM data_link LEFT JOIN failed_crawls ON link_id = id
GROUP BY id, link, data_link.flag
