-- uses: timed_versions
SELECT province_id, forecast_at, w.id AS winner_id, f.id AS freshest_id,
       date_diff('second', w.captured_at, f.captured_at) AS seconds_behind,
       w.temperature::BIGINT - f.temperature AS temperature_gap
FROM (SELECT * FROM timed_versions
      QUALIFY id = max(id) OVER (PARTITION BY province_id, forecast_at)) w
JOIN timed_versions f USING (province_id, forecast_at)
WHERE f.recency = 1 AND f.id <> w.id
