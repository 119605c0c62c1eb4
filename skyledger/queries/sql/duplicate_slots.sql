SELECT province_id, date_forecast, time_forecast, count(*) AS versions, max(id) AS max_id,
       count(*) FILTER (NOT is_expired) AS current_versions
FROM forecast_records WHERE province_id IS NOT NULL AND date_forecast IS NOT NULL
GROUP BY ALL HAVING versions > 1
