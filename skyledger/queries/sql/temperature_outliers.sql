WITH centred AS (
    SELECT id, province_id, time_forecast, temperature, median(temperature::DOUBLE) OVER g AS usual
    FROM forecast_records WHERE province_id IS NOT NULL AND temperature IS NOT NULL
    WINDOW g AS (PARTITION BY province_id, time_forecast)
    QUALIFY count(*) OVER g >= 5
)
SELECT *, median(abs(temperature - usual)) OVER (PARTITION BY province_id, time_forecast) AS spread
FROM centred
QUALIFY abs(temperature - usual) > 6 * greatest(spread, 1)
