-- uses: kept_rows
WITH unknown AS (
    SELECT min(description) AS name_en
    FROM (SELECT DISTINCT description FROM kept_rows WHERE description IS NOT NULL) c
    ANTI JOIN description_dim d
      ON coalesce(lower(d.name_en) LIKE lower(c.description), false)
      OR d.id::VARCHAR LIKE c.description
    GROUP BY lower(description)
)
SELECT id, name_vi, name_en, false AS is_new FROM description_dim
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM description_dim) + row_number() OVER (ORDER BY name_en),
       NULL, name_en, true
FROM unknown
