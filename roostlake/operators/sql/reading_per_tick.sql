-- The newest valid reading (ties: largest id) at each epoch-aligned ten-minute tick of a site,
-- from the first tick at or after its earliest valid reading to its latest.
WITH v AS (
  SELECT id, site_id, ts, temperature_c, humidity_pct FROM sensor_readings
  WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct)
), s AS (
  SELECT site_id, CAST(ceil(epoch_us(min(ts)) / 600000000.0) AS BIGINT) * 600000000 AS lo,
         epoch_us(max(ts)) AS hi
  FROM v GROUP BY site_id
), t AS (
  SELECT site_id, make_timestamp(us) AS tick
  FROM s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, 600000000)) AS us) g
), d AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY id DESC) = 1
)
SELECT t.site_id, t.tick, d.id AS reading_id, d.ts AS reading_ts, d.temperature_c, d.humidity_pct
FROM t ASOF LEFT JOIN d ON t.site_id = d.site_id AND t.tick >= d.ts
