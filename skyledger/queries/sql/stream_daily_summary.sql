SELECT province_id, full_date AS date_forecast, count(*) AS hours, avg(temperature) AS temperature,
       avg(feel_like) AS feel_like, avg(humidity) AS humidity, avg(cloud_cover) AS cloud_cover,
       avg(precipitation) AS precipitation, sum(accumulation)::DECIMAL(20, 2) AS accumulation
FROM (
    SELECT * FROM forecast_records JOIN date_dim ON date_key = date_forecast
    WHERE province_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY province_id, full_date, time_forecast)
)
GROUP BY province_id, full_date
