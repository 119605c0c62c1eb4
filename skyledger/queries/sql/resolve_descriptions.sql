-- uses: kept_rows, grow_description_dim
SELECT id,
       coalesce((SELECT min(d.id) FROM grow_description_dim d
                 WHERE lower(d.name_vi) = lower(description)
                 OR lower(d.name_en) = lower(description)),
                CASE WHEN regexp_full_match(description, '[0-9]{1,18}') THEN description::BIGINT END
       ) AS description_id
FROM kept_rows
