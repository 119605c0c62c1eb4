-- uses: kept_rows
-- One row per kept row and measure; the value is null unless the text is an integer.
SELECT id, [province, date_record, time_record] AS capture, measure,
       CASE WHEN regexp_full_match(text, '-?[0-9]{1,9}') THEN text::BIGINT END AS value
FROM kept_rows UNPIVOT INCLUDE NULLS (
    text FOR measure IN (temperature, feel_like, humidity, uv_index, cloud_cover, precipitation))
