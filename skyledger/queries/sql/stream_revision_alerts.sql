SELECT province_id, date_forecast, time_forecast, min(id) AS first_id, max(id) AS last_id,
       arg_max(temperature, id)::BIGINT - arg_min(temperature, id) AS shift
FROM forecast_records
WHERE province_id IS NOT NULL AND date_forecast IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL HAVING abs(shift) >= 3
