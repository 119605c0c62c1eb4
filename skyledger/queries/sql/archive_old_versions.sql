SELECT f.*, if(
    is_expired AND date_forecast IN (SELECT date_key FROM date_dim WHERE full_date < '2024-03-02')
    AND EXISTS (
        SELECT 1 FROM forecast_records later
        WHERE later.id > f.id AND later.province_id = f.province_id
          AND later.date_forecast = f.date_forecast AND later.time_forecast = f.time_forecast
    ), 'archive', 'facts') AS stored_in
FROM forecast_records f
