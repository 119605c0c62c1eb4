-- uses: current_hours
WITH known AS (
    SELECT province_id, forecast_at, temperature::DOUBLE AS temperature
    FROM current_hours WHERE temperature IS NOT NULL
), bridges AS (
    SELECT a.*, b.temperature - a.temperature AS rise,
           date_diff('hour', a.forecast_at, b.forecast_at) AS width
    FROM known a
    ASOF JOIN known b ON a.province_id = b.province_id AND a.forecast_at < b.forecast_at
)
SELECT *, false AS is_filled FROM known
UNION ALL
SELECT province_id, forecast_at + to_hours(step), temperature + rise * step / width, true
FROM (SELECT *, unnest(range(1, width)) AS step FROM bridges WHERE width <= 24)
