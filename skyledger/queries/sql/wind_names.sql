-- Every non-empty name of a wind direction.
SELECT * FROM (SELECT id, unnest([name_vi, name_en]) AS name FROM wind_direction_dim)
WHERE name <> ''
