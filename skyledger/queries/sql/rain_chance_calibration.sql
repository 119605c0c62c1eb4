-- uses: timed_versions
SELECT least(e.precipitation // 10 * 10, 90) AS band, count(*) AS forecasts,
       avg(e.precipitation) / 100 AS mean_chance, avg((f.accumulation > 0)::INT) AS rain_share,
       avg((e.precipitation - 100 * (f.accumulation > 0)::INT) ** 2) / 10000 AS brier
FROM timed_versions e JOIN timed_versions f USING (province_id, forecast_at)
WHERE e.recency > 1 AND f.recency = 1
  AND e.precipitation BETWEEN 0 AND 100 AND f.accumulation IS NOT NULL
GROUP BY ALL
