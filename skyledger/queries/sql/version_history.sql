-- uses: timed_versions
SELECT id, province_id, forecast_at, (row_number() OVER slot)::INT AS version_no,
       captured_at AS valid_from, lead(captured_at) OVER slot AS valid_to, temperature, accumulation
FROM timed_versions
WINDOW slot AS (PARTITION BY province_id, forecast_at ORDER BY captured_at, id)
