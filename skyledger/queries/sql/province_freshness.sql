WITH captured AS (
    SELECT province_id, full_date + try_cast(time_record AS TIME) AS moment
    FROM forecast_records JOIN date_dim ON date_key = date_record
    WHERE regexp_full_match(time_record, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
SELECT p.id AS province_id, count(DISTINCT moment) AS captures, max(moment) AS last_captured_at,
       date_diff('second', max(moment), max(max(moment)) OVER ()) AS seconds_behind,
       CASE WHEN captures = 0 THEN 'never' WHEN seconds_behind > 86400 THEN 'stale'
            ELSE 'fresh' END AS state
FROM province_dim p LEFT JOIN captured c ON c.province_id = p.id
GROUP BY p.id
