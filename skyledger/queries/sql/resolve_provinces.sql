-- uses: kept_rows
SELECT id, province, coalesce(by_name, by_key) AS province_id,
       CASE WHEN by_name IS NOT NULL THEN 'name'
            WHEN by_key IS NOT NULL THEN 'key' ELSE 'none' END AS matched_by
FROM (
    SELECT k.id, k.province,
           (SELECT min(p.id) FROM province_dim p
            WHERE trim(lower(p.name_vi), ' ') = trim(lower(k.province), ' ')
               OR trim(lower(p.name_en), ' ') = trim(lower(k.province), ' ')) AS by_name,
           CASE WHEN regexp_full_match(k.province, '[0-9]{1,18}') THEN k.province::BIGINT END
               AS by_key
    FROM kept_rows k
)
