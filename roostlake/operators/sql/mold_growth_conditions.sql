-- Critical humidity, growth ceiling (very sensitive class) and the favourable flag per valid reading.
WITH v AS (
  SELECT id, site_id, ts, temperature_c AS t, least(100.0, greatest(0.0, humidity_pct)) AS rh
  FROM sensor_readings
  WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct)
), c AS (
  SELECT *, CASE WHEN t <= 20 THEN -0.00267 * pow(t, 3) + 0.160 * t * t - 3.13 * t + 100 ELSE 70.0 END AS rhcrit
  FROM v
), x AS (
  SELECT *, CASE WHEN abs(rhcrit - 100) < 1e-12 THEN 0.0 ELSE (rhcrit - rh) / (rhcrit - 100) END AS xr
  FROM c
)
SELECT id, site_id, ts, rhcrit, greatest(0.0, 1 + 7 * xr - 2 * xr * xr) AS mmax, rh >= rhcrit AS favourable
FROM x
