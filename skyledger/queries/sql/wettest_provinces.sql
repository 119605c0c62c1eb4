-- uses: current_hours
SELECT forecast_date AS date_forecast,
       row_number() OVER (PARTITION BY forecast_date
                          ORDER BY sum(accumulation) DESC, province_id)::INT AS place,
       province_id, name_vi AS province_name,
       sum(accumulation)::DECIMAL(20, 2) AS total_accumulation,
       count(*) FILTER (accumulation > 0) AS rain_hours
FROM current_hours JOIN province_dim p ON p.id = province_id
GROUP BY forecast_date, province_id, name_vi HAVING sum(accumulation) > 0
QUALIFY place <= 10
