SELECT f.id, p.name_vi AS province_name, captured.full_date AS date_record, time_record,
       time_forecast, predicted.full_date AS date_forecast, temperature, feel_like,
       d.name_vi AS description_name, w.name_vi AS wind_direction_name,
       wind_speed, humidity, uv_index, cloud_cover, precipitation, accumulation
FROM forecast_records f
JOIN province_dim p ON p.id = province_id
JOIN date_dim captured ON captured.date_key = f.date_record
JOIN date_dim predicted ON predicted.date_key = f.date_forecast
JOIN description_dim d ON d.id = description_id
JOIN wind_direction_dim w ON w.id = wind_direction_id
WHERE NOT is_expired
