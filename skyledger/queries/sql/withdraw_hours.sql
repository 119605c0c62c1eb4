-- uses: resolve_dates
SELECT id, is_expired OR withdrawn AS is_expired, withdrawn AND NOT is_expired AS newly_expired
FROM (
    SELECT id, is_expired, EXISTS (
        SELECT 1 FROM resolve_dates d JOIN records_staging s USING (id)
        WHERE d.date_forecast = f.date_forecast AND s.time_forecast = f.time_forecast
    ) AS withdrawn
    FROM forecast_records f
)
