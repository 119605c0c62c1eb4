SELECT column_name, count(*) AS row_count, max(id) AS max_id,
       count(*) - count(text) AS null_count, count(*) FILTER (text = '') AS empty_count,
       count(DISTINCT text) AS distinct_count, count(number) AS integer_count,
       min(number) AS min_integer, max(number) AS max_integer, max(length(text))::INT AS max_length
FROM (
    SELECT *, CASE WHEN regexp_full_match(text, '-?[0-9]{1,9}') THEN text::INT END AS number
    FROM records_staging UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
GROUP BY column_name
