SELECT id AS config_id, flag, status, trim(error_to_email, ' ') AS recipient,
       CASE WHEN flag = false THEN 'disabled' ELSE 'unfinished' END AS reason
FROM feed_config WHERE flag = false OR trim(status, ' ') NOT LIKE '%ED'
