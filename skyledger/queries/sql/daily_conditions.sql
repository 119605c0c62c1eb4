-- uses: current_hours
SELECT province_id, forecast_date AS date_forecast, count(*) AS hours,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       max(wind_speed) AS max_wind_speed, max(uv_index) AS max_uv_index,
       first(name ORDER BY name_hours DESC, name) AS description,
       max(name_hours) AS description_hours
FROM (
    SELECT h.*, coalesce(name_vi, name_en) AS name,
           count(name) OVER (PARTITION BY province_id, forecast_date, name) AS name_hours
    FROM current_hours h LEFT JOIN description_dim d ON d.id = description_id
)
GROUP BY province_id, forecast_date
