-- uses: hourly_facts
-- The last unexpired version of each province and hour.
SELECT * FROM hourly_facts WHERE NOT is_expired
QUALIFY id = max(id) OVER (PARTITION BY province_id, forecast_at)
