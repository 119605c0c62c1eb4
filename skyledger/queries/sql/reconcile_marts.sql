SELECT province, date_forecast, coalesce(h.hours, 0) AS hours,
       h.temperature AS hourly_temperature, d.temperature AS daily_temperature,
       h.accumulation AS hourly_accumulation, d.accumulation AS daily_accumulation,
       CASE WHEN h.hours IS NULL THEN 'no_hours'
            WHEN d.province IS NULL THEN 'no_day'
            WHEN h.accumulation IS DISTINCT FROM d.accumulation
              OR (h.temperature IS NULL) <> coalesce(isnan(d.temperature), true)
              OR abs(h.temperature - d.temperature) > 0.01 THEN 'differs'
            ELSE 'agrees' END AS verdict
FROM (SELECT province, date_forecast, count(*) AS hours, avg(temperature) AS temperature,
             sum(accumulation)::DECIMAL(20, 2) AS accumulation
      FROM hourly_mart GROUP BY ALL) h
FULL JOIN daily_mart d USING (province, date_forecast)
