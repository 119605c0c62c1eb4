-- uses: kept_rows
WITH texts AS (
    SELECT id, 'record' AS role, coalesce(nullif(date_record, ''), '07-03-2024') AS text
    FROM kept_rows
    UNION ALL
    SELECT id, 'forecast', date_forecast FROM kept_rows
), keyed AS (
    SELECT id, role,
           CASE WHEN regexp_full_match(text, '[0-9]{1,18}') THEN text::BIGINT
                WHEN regexp_full_match(text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN d.date_key
           END AS date_key
    FROM texts LEFT JOIN date_dim d ON d.full_date = try_strptime(text, '%d-%m-%Y')::DATE
)
SELECT k.id, coalesce(nullif(k.time_record, ''), '12:00:00') AS time_record,
       r.date_key AS date_record, f.date_key AS date_forecast
FROM kept_rows k
JOIN keyed r ON r.id = k.id AND r.role = 'record'
JOIN keyed f ON f.id = k.id AND f.role = 'forecast'
