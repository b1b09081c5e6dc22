-- Stored readings with a time, projected to the columns risk and dashboard jobs read.
SELECT id, site_id, ts, temperature_c, humidity_pct, h2s_ppm, co2_ppm, nh3_ppm, error
FROM sensor_readings
WHERE ts IS NOT NULL
