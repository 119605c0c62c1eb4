-- uses: wind_names
SELECT wind_direction, row_count, min(w.id) AS first_id,
       first(w.id ORDER BY length(w.name) DESC, w.id) AS longest_id,
       first_id IS DISTINCT FROM longest_id AS differs
FROM (SELECT wind_direction, count(*) AS row_count FROM records_staging
      WHERE NOT regexp_full_match(wind_direction, '[0-9]*') GROUP BY ALL)
LEFT JOIN wind_names w ON contains(lower(wind_direction), lower(w.name))
GROUP BY wind_direction, row_count
