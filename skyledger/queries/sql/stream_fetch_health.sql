SELECT date_trunc('hour', fetched_at) AS hour_start, page_day, count(*) AS requests,
       count(*) FILTER (failed) AS failures, count(*) FILTER (http_status IS NULL) AS timeouts,
       count(DISTINCT link_id) FILTER (failed) AS failing_links
FROM (SELECT DISTINCT * EXCLUDE (html), http_status IS DISTINCT FROM 200 OR html IS NULL AS failed
      FROM fetched_pages)
GROUP BY ALL
