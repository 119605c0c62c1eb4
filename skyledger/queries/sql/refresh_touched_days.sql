-- uses: load_fact_history
WITH named AS (
    SELECT f.*, p.name_vi AS province, full_date AS day
    FROM load_fact_history f
    JOIN province_dim p ON p.id = province_id
    JOIN date_dim ON date_key = f.date_forecast
    WHERE p.name_vi IS NOT NULL
    QUALIFY max(f.id) OVER (PARTITION BY province, day)
            > (SELECT coalesce(max(id), 0) FROM forecast_records)
), hours AS (
    SELECT n.*, full_date AS captured, d.name_vi AS name,
           count(d.name_vi) OVER (PARTITION BY province, day, d.name_vi) AS name_hours
    FROM named n
    JOIN date_dim ON date_key = n.date_record
    JOIN grow_description_dim d ON d.id = description_id
    JOIN wind_direction_dim w ON w.id = wind_direction_id
    WHERE NOT is_expired
), source AS (
    SELECT province, arg_max(captured, id) AS date_record, arg_max(time_record, id) AS time_record,
           day AS date_forecast, avg(temperature) AS temperature, avg(feel_like) AS feel_like,
           first(name ORDER BY name_hours DESC, name) AS description,
           avg(humidity) AS humidity, avg(cloud_cover) AS cloud_cover,
           avg(precipitation) AS precipitation, sum(accumulation)::DECIMAL(20, 2) AS accumulation,
           true AS is_available
    FROM hours GROUP BY province, day
)
SELECT * FROM source
UNION ALL
SELECT * FROM daily_mart ANTI JOIN source USING (province, date_forecast)
