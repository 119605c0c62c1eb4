-- uses: transform_staging, fill_gaps_within_capture, wind_longest_match
WITH captured AS (
    SELECT *, dense_rank() OVER (ORDER BY province, date_record, time_record) AS capture
    FROM kept_rows
), winds AS (
    SELECT k.id, coalesce(nullif(k.wind_direction, ''), b.wind_direction) AS text,
           CASE WHEN regexp_full_match(k.wind_speed, '-?[0-9]{1,9}') THEN k.wind_speed::INT
                WHEN regexp_full_match(a.wind_speed, '-?[0-9]{1,9}') THEN a.wind_speed::INT
           END AS wind_speed
    FROM captured k
    LEFT JOIN captured b ON b.capture = k.capture AND b.id = k.id - 1
    LEFT JOIN captured a ON a.capture = k.capture AND a.id = k.id + 1
)
SELECT id, province_id, time_record, date_record, time_forecast, date_forecast,
       m.temperature, m.feel_like, description_id,
       if(regexp_full_match(text, '[0-9]{1,18}'), text::BIGINT, longest_id) AS wind_direction_id,
       w.wind_speed, m.humidity, m.uv_index, m.cloud_cover, m.precipitation, accumulation
FROM transform_staging
JOIN fill_gaps_within_capture m USING (id)
JOIN winds w USING (id)
LEFT JOIN wind_longest_match ON wind_direction = text
