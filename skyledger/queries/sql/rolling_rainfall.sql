-- uses: current_hours
SELECT province_id, forecast_at,
       sum(accumulation) OVER (series RANGE INTERVAL 5 HOUR PRECEDING)::DECIMAL(20, 2) AS rain_6h,
       sum(accumulation) OVER (series RANGE INTERVAL 23 HOUR PRECEDING)::DECIMAL(20, 2) AS rain_24h,
       sum(accumulation) OVER (series RANGE INTERVAL 71 HOUR PRECEDING)::DECIMAL(20, 2) AS rain_72h,
       count(accumulation) OVER (series RANGE INTERVAL 23 HOUR PRECEDING) AS hours_known_24h
FROM current_hours
WINDOW series AS (PARTITION BY province_id ORDER BY forecast_at)
