-- The crawls without a good page for today.
SELECT link_id, fetched_at FROM fetched_pages
EXCEPT
SELECT link_id, fetched_at FROM fetched_pages
WHERE page_day = 1 AND http_status = 200 AND html IS NOT NULL
