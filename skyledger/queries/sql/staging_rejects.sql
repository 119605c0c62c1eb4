-- uses: resolve_provinces, resolve_dates, resolve_descriptions
SELECT id, fault[1] AS reason, fault[2] AS bad_value
FROM (
    SELECT id,
           CASE WHEN coalesce(r.province, '') = '' THEN ['missing_province', r.province]
                WHEN coalesce(r.time_forecast, '') = ''
                     THEN ['missing_time_forecast', r.time_forecast]
                WHEN coalesce(r.date_forecast, '') = ''
                     THEN ['missing_date_forecast', r.date_forecast]
                WHEN p.province_id IS NULL THEN ['unresolved_province', r.province]
                WHEN d.date_record IS NULL THEN ['unresolved_date_record', r.date_record]
                WHEN d.date_forecast IS NULL THEN ['unresolved_date_forecast', r.date_forecast]
                WHEN r.description IS NOT NULL AND s.description_id IS NULL
                     THEN ['unresolved_description', r.description] END AS fault
    FROM records_staging r
    LEFT JOIN resolve_provinces p USING (id)
    LEFT JOIN resolve_dates d USING (id)
    LEFT JOIN resolve_descriptions s USING (id)
)
WHERE fault IS NOT NULL
