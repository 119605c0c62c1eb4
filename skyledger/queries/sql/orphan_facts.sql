WITH members(column_name, key_value) AS (
    SELECT 'province_id', id FROM province_dim
    UNION ALL SELECT unnest(['date_record', 'date_forecast']), date_key FROM date_dim
    UNION ALL SELECT 'description_id', id FROM description_dim
    UNION ALL SELECT 'wind_direction_id', id FROM wind_direction_dim
), keys AS (
    SELECT * FROM forecast_records UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (
        province_id, date_record, date_forecast, description_id, wind_direction_id))
)
SELECT id, column_name, key_value, if(key_value IS NULL, 'null', 'unknown') AS problem, is_expired
FROM keys ANTI JOIN members USING (column_name, key_value)
