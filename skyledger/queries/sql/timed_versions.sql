-- uses: hourly_facts
-- The versions with a real capture time; the one captured last has recency 1.
SELECT f.*, full_date + try_cast(time_record AS TIME) AS captured_at,
       row_number() OVER (PARTITION BY province_id, forecast_at
                          ORDER BY captured_at DESC, id DESC) AS recency
FROM hourly_facts f JOIN date_dim ON date_key = date_record
WHERE regexp_full_match(time_record, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
