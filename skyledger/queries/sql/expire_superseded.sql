SELECT id, is_expired OR superseded AS is_expired, superseded AND NOT is_expired AS newly_expired
FROM (
    SELECT id, is_expired,
           province_id IS NOT NULL AND date_forecast IS NOT NULL
           AND id < max(id) OVER (PARTITION BY province_id, date_forecast, time_forecast)
               AS superseded
    FROM forecast_records
)
