-- uses: transform_staging
WITH appended AS (
    SELECT * FROM forecast_records
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM forecast_records) + row_number() OVER (ORDER BY id),
           * EXCLUDE (id), false
    FROM transform_staging
)
SELECT * REPLACE (is_expired OR EXISTS (
    SELECT 1 FROM appended later
    WHERE later.id > f.id AND later.province_id = f.province_id
      AND later.date_forecast = f.date_forecast AND later.time_forecast = f.time_forecast
) AS is_expired)
FROM appended f
