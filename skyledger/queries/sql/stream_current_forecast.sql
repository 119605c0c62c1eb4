SELECT province_id, date_forecast, time_forecast, id, count(*) OVER slot AS versions,
       temperature, description_id, precipitation, accumulation
FROM forecast_records WHERE province_id IS NOT NULL AND date_forecast IS NOT NULL
WINDOW slot AS (PARTITION BY province_id, date_forecast, time_forecast)
QUALIFY id = max(id) OVER slot
