-- uses: current_hours
SELECT province_id, min(forecast_at) AS spell_start, max(forecast_at) AS spell_end,
       count(*) AS hours, max(feel_like) AS peak_feel_like,
       first(forecast_at ORDER BY feel_like DESC, forecast_at) AS peak_at
FROM (
    SELECT *, forecast_at - to_hours(row_number() OVER (PARTITION BY province_id
                                                        ORDER BY forecast_at)) AS spell
    FROM current_hours WHERE feel_like >= 35
)
GROUP BY province_id, spell HAVING count(*) >= 3
