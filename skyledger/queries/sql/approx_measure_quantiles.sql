SELECT province_id, measure, n AS value_count, sorted[(5 * n + 99) // 100] AS p05,
       sorted[(50 * n + 99) // 100] AS p50, sorted[(95 * n + 99) // 100] AS p95
FROM (
    SELECT province_id, measure, count(*) AS n, list(value ORDER BY value) AS sorted
    FROM forecast_records
    UNPIVOT (value FOR measure IN (temperature, feel_like, humidity, wind_speed))
    WHERE province_id IS NOT NULL GROUP BY ALL
)
