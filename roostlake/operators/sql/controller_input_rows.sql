-- Valid readings shaped for the fan controller.
SELECT id, site_id, ts, temperature_c AS t_in, humidity_pct / 100 AS rh,
       coalesce(h2s_ppm, 0.0) AS h2s, co2_ppm AS co2
FROM sensor_readings
WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct)
