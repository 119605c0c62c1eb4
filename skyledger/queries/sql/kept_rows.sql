-- The staged rows that say where and when they apply.
SELECT * FROM records_staging
WHERE province <> '' AND time_forecast <> '' AND date_forecast <> ''
