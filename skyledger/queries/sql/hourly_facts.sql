-- The facts that name a province and a real clock hour.
SELECT f.*, full_date AS forecast_date, full_date + try_cast(time_forecast AS TIME) AS forecast_at
FROM forecast_records f JOIN date_dim ON date_key = date_forecast
WHERE province_id IS NOT NULL AND regexp_full_match(time_forecast, '([01][0-9]|2[0-3]):00')
