-- Wet bulb (Stull), THI with RH clamped to [1, 99], and the station heat-stress index.
WITH v AS (
  SELECT id, temperature_c AS t, humidity_pct AS rh, least(99.0, greatest(1.0, humidity_pct)) AS rc
  FROM sensor_readings
  WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct)
), w AS (
  SELECT id, t, rh,
    t * atan(0.151977 * sqrt(rc + 8.313659)) + atan(t + rc) - atan(rc - 1.676331)
      + 0.00391838 * pow(rc, 1.5) * atan(0.023101 * rc) - 4.686035 AS tw_c,
    CASE WHEN rh < 0 THEN NULL ELSE
    t * atan(0.151977 * sqrt(rh + 8.313659)) + atan(t + rh) - atan(rh - 1.676331)
      + 0.00391838 * pow(rh, 1.5) * atan(0.023101 * rh) - 4.686035 END AS tw_u
  FROM v
)
SELECT id, tw_c AS wet_bulb,
       printf('%.2f', 0.85 * t + 0.15 * tw_c)::DOUBLE AS thi,
       printf('%.2f', 0.6 * t + 0.4 * tw_u)::DOUBLE AS hsi,
       CASE WHEN tw_u IS NULL THEN NULL
            WHEN 0.6 * t + 0.4 * tw_u > 76 THEN 'critical'
            WHEN 0.6 * t + 0.4 * tw_u > 70 THEN 'warning' ELSE 'normal' END AS heat_stress_status
FROM w
