WITH versions AS (
    SELECT f.*, full_date,
           lag(id) OVER (PARTITION BY province_id, full_date, time_forecast ORDER BY id) AS old_id
    FROM forecast_records f JOIN date_dim ON date_key = date_forecast WHERE province_id IS NOT NULL
)
SELECT n.province_id, n.full_date AS date_forecast, count(*) AS revisions,
       avg(abs(n.temperature::BIGINT - o.temperature)) AS mean_temperature_change,
       max(abs(n.temperature::BIGINT - o.temperature)) AS max_temperature_change,
       count(*) FILTER (n.description_id <> o.description_id) AS description_changes,
       count(*) FILTER ((n.accumulation > 0) <> (o.accumulation > 0)) AS rain_flips
FROM versions n JOIN versions o ON o.id = n.old_id
GROUP BY n.province_id, n.full_date
