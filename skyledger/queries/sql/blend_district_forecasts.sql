-- uses: landing_lines, records_staging, transform_staging
WITH kept AS (
    SELECT t.* REPLACE (predicted.full_date AS date_forecast)
    FROM transform_staging t
    JOIN extract_to_staging s USING (id)
    JOIN landing_lines l USING (file_path, line_no)
    JOIN date_dim captured ON captured.date_key = t.date_record
    JOIN date_dim predicted ON predicted.date_key = t.date_forecast
    QUALIFY row_number() OVER (
        PARTITION BY regexp_replace(split_part(l.line, ', ', 1), '^\x{FEFF}', ''),
                     t.province_id, predicted.full_date, t.time_forecast
        ORDER BY captured.full_date DESC, t.time_record DESC, id DESC) = 1
)
SELECT province_id, date_forecast, time_forecast, count(*) AS districts,
       avg(temperature) AS temperature, avg(feel_like) AS feel_like, avg(humidity) AS humidity,
       avg(cloud_cover) AS cloud_cover, avg(precipitation) AS precipitation,
       avg(accumulation) AS accumulation, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, max(accumulation) AS max_accumulation
FROM kept GROUP BY province_id, date_forecast, time_forecast
