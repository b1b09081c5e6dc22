-- Temperature, humidity and gas labels of every stored reading.
SELECT id,
  CASE WHEN temperature_c IS NULL THEN NULL
       WHEN temperature_c < -7 OR temperature_c > 30 THEN 'critical'
       WHEN temperature_c < 4 OR temperature_c > 27 THEN 'warning' ELSE 'normal' END AS temperature_status,
  CASE WHEN humidity_pct IS NULL THEN NULL
       WHEN humidity_pct <= 50 OR humidity_pct >= 85 THEN 'critical'
       WHEN humidity_pct <= 55 OR humidity_pct >= 80 THEN 'warning' ELSE 'normal' END AS humidity_status,
  CASE WHEN h2s_ppm IS NULL THEN NULL WHEN h2s_ppm > 1700 THEN 'critical'
       WHEN h2s_ppm > 12 THEN 'warning' ELSE 'normal' END AS h2s_level,
  CASE WHEN co2_ppm IS NULL THEN NULL WHEN co2_ppm > 3000 THEN 'critical'
       WHEN co2_ppm > 2500 THEN 'warning' ELSE 'normal' END AS co2_level,
  CASE WHEN nh3_ppm IS NULL THEN NULL WHEN nh3_ppm > 25 THEN 'critical'
       WHEN nh3_ppm > 15 THEN 'warning' ELSE 'normal' END AS nh3_level
FROM sensor_readings
