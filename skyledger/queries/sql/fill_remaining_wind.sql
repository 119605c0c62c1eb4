-- uses: kept_rows
WITH winds AS (
    SELECT id, trim(lower(province), ' ') AS place, nullif(wind_direction, '') AS direction,
           CASE WHEN regexp_full_match(wind_speed, '-?[0-9]{1,9}') THEN wind_speed::INT END AS speed
    FROM kept_rows
)
SELECT id,
       coalesce(arg_max(direction, id) OVER upto, arg_min(direction, id) OVER whole)
           AS wind_direction,
       coalesce(arg_max(speed, id) OVER upto, arg_min(speed, id) OVER whole) AS wind_speed
FROM winds
WINDOW upto AS (PARTITION BY place ORDER BY id), whole AS (PARTITION BY place)
