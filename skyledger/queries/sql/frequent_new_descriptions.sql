SELECT lower(description) AS description, count(*) AS estimated_rows,
       sum(count(*)) OVER ()::BIGINT AS total_rows
FROM records_staging s
ANTI JOIN (SELECT lower(unnest([name_vi, name_en])) AS name FROM description_dim
           WHERE name_vi IS NOT NULL) d ON d.name = lower(s.description)
WHERE description <> ''
GROUP BY 1
QUALIFY 100 * estimated_rows >= total_rows
