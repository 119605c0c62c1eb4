SELECT province, level, period_start, count(*) AS hours, count(DISTINCT date_forecast) AS days,
       avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, sum(accumulation)::DECIMAL(20, 2) AS total_accumulation,
       count(DISTINCT date_forecast) FILTER (accumulation > 0) AS rain_days
FROM (
    SELECT *, 'week' AS level, date_trunc('week', date_forecast)::DATE AS period_start
    FROM hourly_mart
    UNION ALL SELECT *, 'month', date_trunc('month', date_forecast)::DATE FROM hourly_mart
    UNION ALL SELECT *, 'all', min(date_forecast) OVER (PARTITION BY province) FROM hourly_mart
)
GROUP BY ALL
