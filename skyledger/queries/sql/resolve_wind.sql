-- uses: kept_rows, wind_names
WITH filled AS (
    SELECT k.id, coalesce(nullif(k.wind_direction, ''), b.wind_direction) AS text,
           CASE WHEN regexp_full_match(k.wind_speed, '-?[0-9]{1,9}') THEN k.wind_speed::INT
                WHEN regexp_full_match(a.wind_speed, '-?[0-9]{1,9}') THEN a.wind_speed::INT
           END AS wind_speed
    FROM kept_rows k
    LEFT JOIN kept_rows b ON b.id = k.id - 1
    LEFT JOIN kept_rows a ON a.id = k.id + 1
)
SELECT id,
       CASE WHEN regexp_full_match(text, '[0-9]{1,18}') THEN text::BIGINT
            ELSE (SELECT min(w.id) FROM wind_names w WHERE contains(lower(text), lower(w.name)))
       END AS wind_direction_id,
       wind_speed
FROM filled
