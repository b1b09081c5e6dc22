-- Readings usable for risk work: a time and finite temperature and humidity.
SELECT id, site_id, ts, temperature_c, humidity_pct
FROM sensor_readings
WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct)
