-- uses: timed_versions
SELECT province_id, forecast_at, id, captured_at, temperature, precipitation, accumulation
FROM (SELECT DISTINCT province_id, forecast_at FROM timed_versions)
LEFT JOIN (
    SELECT * FROM timed_versions WHERE captured_at <= forecast_at - INTERVAL 12 HOUR
    QUALIFY recency = min(recency) OVER (PARTITION BY province_id, forecast_at)
) USING (province_id, forecast_at)
