-- uses: resolve_provinces, resolve_dates, resolve_descriptions, resolve_wind, fill_measure_gaps
SELECT id, p.province_id, d.time_record, d.date_record, k.time_forecast, d.date_forecast,
       m.temperature, m.feel_like, s.description_id, w.wind_direction_id, w.wind_speed,
       m.humidity, m.uv_index, m.cloud_cover, m.precipitation,
       CASE WHEN coalesce(k.accumulation, '') = '' THEN '0'
            WHEN regexp_full_match(k.accumulation, '-?[0-9]{1,7}(\.[0-9]+)?') THEN k.accumulation
       END::DECIMAL(10, 2) AS accumulation
FROM kept_rows k
JOIN resolve_provinces p USING (id)
JOIN resolve_dates d USING (id)
JOIN resolve_descriptions s USING (id)
JOIN resolve_wind w USING (id)
JOIN fill_measure_gaps m USING (id)
WHERE p.province_id IS NOT NULL AND d.date_record IS NOT NULL AND d.date_forecast IS NOT NULL
  AND (k.description IS NULL OR s.description_id IS NOT NULL)
