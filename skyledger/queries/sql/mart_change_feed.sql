-- uses: publish_hourly_mart
WITH cells AS (
    SELECT * FROM (
        SELECT province, date_forecast, time_forecast,
               COLUMNS(* EXCLUDE (province, date_forecast, time_forecast, is_available))::VARCHAR
        FROM (SELECT * FROM hourly_mart UNION ALL SELECT * FROM publish_hourly_mart)
    ) UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS(* EXCLUDE (province, date_forecast, time_forecast))))
), changed AS (
    SELECT province, date_forecast, time_forecast, string_agg(name, ',' ORDER BY name) AS names
    FROM (SELECT * EXCLUDE (value) FROM cells GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    GROUP BY ALL
)
SELECT province, date_forecast, time_forecast, if(names IS NULL, 'insert', 'update') AS change_type,
       coalesce(names, '') AS changed_columns,
       m.temperature AS old_temperature, p.temperature AS new_temperature
FROM publish_hourly_mart p
LEFT JOIN hourly_mart m USING (province, date_forecast, time_forecast)
LEFT JOIN changed USING (province, date_forecast, time_forecast)
WHERE m.province IS NULL OR names IS NOT NULL
