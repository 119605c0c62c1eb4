-- uses: timed_versions
WITH readings AS (
    SELECT * FROM timed_versions
    UNPIVOT (value FOR measure IN (temperature, feel_like, humidity, wind_speed))
), errors AS (
    SELECT measure, date_diff('hour', date_trunc('hour', e.captured_at), forecast_at) AS lead_hours,
           e.value::DOUBLE - f.value AS miss
    FROM readings e JOIN readings f USING (province_id, forecast_at, measure)
    WHERE e.recency > 1 AND f.recency = 1
)
SELECT measure, lead_hours, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY ALL
