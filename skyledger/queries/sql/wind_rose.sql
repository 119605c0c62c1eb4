SELECT province, wind_direction, count(*) AS hours,
       count(*) FILTER (wind_speed < 12) AS light_hours,
       count(*) FILTER (wind_speed BETWEEN 12 AND 28) AS moderate_hours,
       count(*) FILTER (wind_speed > 28) AS strong_hours,
       avg(wind_speed) AS mean_speed, count(*) / sum(count(*)) OVER (PARTITION BY province) AS share
FROM hourly_mart WHERE wind_direction IS NOT NULL AND wind_speed >= 0
GROUP BY province, wind_direction
