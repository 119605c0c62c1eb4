-- uses: build_snapshot
WITH source AS (
    SELECT province_name AS province, arg_max(date_record, id) AS date_record,
           arg_max(time_record, id) AS time_record, date_forecast,
           avg(temperature) AS temperature, avg(feel_like) AS feel_like,
           (SELECT first(name ORDER BY n DESC, name)
            FROM (SELECT description_name AS name, count(*) AS n FROM build_snapshot GROUP BY 1)
            WHERE name IS NOT NULL) AS description,
           avg(humidity) AS humidity, avg(cloud_cover) AS cloud_cover,
           avg(precipitation) AS precipitation, sum(accumulation)::DECIMAL(20, 2) AS accumulation
    FROM build_snapshot WHERE province_name IS NOT NULL GROUP BY province_name, date_forecast
)
SELECT *, true AS is_available FROM source
UNION ALL
SELECT * REPLACE (true AS is_available)
FROM daily_mart ANTI JOIN source USING (province, date_forecast)
