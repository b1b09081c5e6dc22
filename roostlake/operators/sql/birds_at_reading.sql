-- Newest logged chicken count at or before each valid reading (ties: largest id), else 0.
WITH v AS (
  SELECT id, site_id, ts FROM sensor_readings
  WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct)
), c AS (
  SELECT site_id, ts, number_of_chickens AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY id DESC) AS rn
    FROM cv_counts WHERE ts IS NOT NULL) WHERE rn = 1
)
SELECT v.id, v.site_id, v.ts, CAST(coalesce(c.n, 0) AS INTEGER) AS n_birds
FROM v ASOF LEFT JOIN c ON v.site_id = c.site_id AND c.ts <= v.ts
