SELECT f.*, copies
FROM forecast_records f
JOIN (SELECT * EXCLUDE (id, is_expired), max(id) AS id, count(*) AS copies
      FROM forecast_records GROUP BY ALL) USING (id)
