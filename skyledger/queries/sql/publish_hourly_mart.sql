-- uses: build_snapshot
WITH source AS (
    SELECT * EXCLUDE (id) RENAME (province_name AS province, description_name AS description,
                                  wind_direction_name AS wind_direction)
    FROM build_snapshot WHERE province_name IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY province_name, date_forecast, time_forecast)
)
SELECT *, true AS is_available FROM source
UNION ALL
SELECT * REPLACE (true AS is_available)
FROM hourly_mart ANTI JOIN source USING (province, date_forecast, time_forecast)
