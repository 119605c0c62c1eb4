-- uses: measure_cells
WITH cells AS (
    SELECT id, measure, value, dense_rank() OVER (ORDER BY capture, measure) AS series
    FROM measure_cells
), filled AS (
    SELECT c.id, c.measure, c.series,
           coalesce(c.value, CASE WHEN b.id IS NOT NULL AND a.id IS NOT NULL THEN
               coalesce(round_even((b.value + a.value) / 2, 0)::BIGINT, b.value, a.value) END)
                   AS value
    FROM cells c
    LEFT JOIN cells b ON b.series = c.series AND b.id = c.id - 1
    LEFT JOIN cells a ON a.series = c.series AND a.id = c.id + 1
), closed AS (
    SELECT f.id, f.measure,
           coalesce(f.value,
                    CASE WHEN f.id = max(f.id) OVER (PARTITION BY f.series) THEN b.value END)
                        AS value
    FROM filled f LEFT JOIN filled b ON b.series = f.series AND b.id = f.id - 1
)
SELECT id,
       max(value) FILTER (measure = 'temperature')::INT AS temperature,
       max(value) FILTER (measure = 'feel_like')::INT AS feel_like,
       max(value) FILTER (measure = 'humidity')::INT AS humidity,
       max(if(value > 11, 11, value)) FILTER (measure = 'uv_index')::INT AS uv_index,
       max(value) FILTER (measure = 'cloud_cover')::INT AS cloud_cover,
       max(value) FILTER (measure = 'precipitation')::INT AS precipitation
FROM closed GROUP BY id
