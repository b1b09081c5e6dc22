-- Daily climate summary per site over valid readings.
SELECT site_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       min(temperature_c) AS min_t, avg(temperature_c) AS avg_t, max(temperature_c) AS max_t,
       min(humidity_pct) AS min_rh, avg(humidity_pct) AS avg_rh, max(humidity_pct) AS max_rh,
       max(co2_ppm) AS max_co2
FROM sensor_readings
WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct)
GROUP BY site_id, CAST(ts AS DATE)
