-- Minutes of consecutive readings (ending at each one) with THI >= 24, at most 12 rows of 10 minutes.
WITH v AS (
  SELECT id, site_id, ts, temperature_c AS t, least(99.0, greatest(1.0, humidity_pct)) AS rc
  FROM sensor_readings
  WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct)
), x AS (
  SELECT id, site_id, ts,
    0.85 * t + 0.15 * (t * atan(0.151977 * sqrt(rc + 8.313659)) + atan(t + rc) - atan(rc - 1.676331)
      + 0.00391838 * pow(rc, 1.5) * atan(0.023101 * rc) - 4.686035) AS thi,
    row_number() OVER (PARTITION BY site_id ORDER BY ts, id) AS idx
  FROM v
), c AS (
  SELECT *, max(CASE WHEN thi < 24 THEN idx END) OVER (
      PARTITION BY site_id ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_cool
  FROM x
)
SELECT id, site_id, ts, CAST(least(12, idx - coalesce(last_cool, 0)) * 10 AS INTEGER) AS streak_min
FROM c
