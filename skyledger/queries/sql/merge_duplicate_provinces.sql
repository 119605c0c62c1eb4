WITH RECURSIVE names AS (
    SELECT id, nullif(trim(lower(unnest([name_vi, name_en])), ' '), '') AS name FROM province_dim
), reached(id, other) AS (
    SELECT id, id FROM province_dim
    UNION
    SELECT r.id, b.id FROM reached r JOIN names a ON a.id = r.other JOIN names b ON b.name = a.name
)
SELECT id AS province_id, surviving_id, group_size,
       (SELECT count(*) FROM forecast_records f
        WHERE f.province_id = g.id AND g.id <> surviving_id) AS facts_moved
FROM (SELECT id, min(other) AS surviving_id, count(*) AS group_size FROM reached GROUP BY id) g
