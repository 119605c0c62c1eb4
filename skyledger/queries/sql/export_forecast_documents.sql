WITH hours AS (
    SELECT row_number() OVER (PARTITION BY province, date_forecast ORDER BY time_forecast) AS place,
           time_forecast, * EXCLUDE (time_forecast, is_available)
    FROM hourly_mart WHERE is_available
)
SELECT province, date_forecast, coalesce(place, 0)::INT AS position,
       hours.* EXCLUDE (place, province, date_forecast), d.is_available IS TRUE AS has_summary,
       d.date_record AS day_date_record, d.time_record AS day_time_record,
       d.temperature AS day_temperature, d.feel_like AS day_feel_like,
       d.description AS day_description, d.humidity AS day_humidity,
       d.cloud_cover AS day_cloud_cover, d.precipitation AS day_precipitation,
       d.accumulation AS day_accumulation
FROM hours FULL JOIN (FROM daily_mart WHERE is_available) d USING (province, date_forecast)
