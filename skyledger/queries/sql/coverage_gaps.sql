-- uses: current_hours
SELECT a.province_id, a.forecast_at + INTERVAL 1 HOUR AS gap_start,
       b.forecast_at - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', a.forecast_at, b.forecast_at) - 1 AS missing_hours
FROM current_hours a
ASOF JOIN current_hours b ON a.province_id = b.province_id AND a.forecast_at < b.forecast_at
WHERE missing_hours > 0
