-- Per site and day: scored readings, MEDIUM and HIGH counts, peak THI, score and streak, HIGH share.
WITH v AS (
  SELECT id, site_id, ts, humidity_pct, temperature_c AS t, least(99.0, greatest(1.0, humidity_pct)) AS rc
  FROM sensor_readings
  WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct)
), x AS (
  SELECT id, site_id, ts, humidity_pct,
    0.85 * t + 0.15 * (t * atan(0.151977 * sqrt(rc + 8.313659)) + atan(t + rc) - atan(rc - 1.676331)
      + 0.00391838 * pow(rc, 1.5) * atan(0.023101 * rc) - 4.686035) AS thi,
    row_number() OVER (PARTITION BY site_id ORDER BY ts, id) AS idx
  FROM v
), c AS (
  SELECT *, max(CASE WHEN thi < 24 THEN idx END) OVER (
      PARTITION BY site_id ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_cool
  FROM x
), s AS (
  SELECT id, site_id, ts, thi, humidity_pct,
    CAST(least(12, idx - coalesce(last_cool, 0)) * 10 AS INTEGER) AS streak_min
  FROM c
), b AS (
  SELECT *,
    CASE WHEN thi < 17 THEN 0.0 WHEN thi < 20 THEN 0.15 WHEN thi < 22 THEN 0.35 WHEN thi < 24 THEN 0.6
         WHEN thi < 26 THEN 0.8 WHEN thi < 28 THEN 0.9 ELSE 1.0 END
    + CASE WHEN thi >= 24 AND streak_min >= 30
           THEN least(0.20, 0.05 + 0.15 * (1 - exp(-0.06 * (streak_min - 30)))) ELSE 0.0 END AS raw
  FROM s WHERE humidity_pct BETWEEN 0 AND 100
), r AS (
  SELECT id, site_id, ts, printf('%.2f', thi)::DOUBLE AS thi, streak_min,
         printf('%.1f', 100 * least(1.0, greatest(0.0, raw)))::DOUBLE AS score,
         CASE WHEN least(1.0, greatest(0.0, raw)) < 0.5 THEN 'LOW - Monitor'
              WHEN least(1.0, greatest(0.0, raw)) < 0.75 THEN 'MEDIUM - Elevated risk - Prepare to act'
              ELSE 'HIGH - Take action now' END AS level
  FROM b
)
SELECT site_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE level LIKE 'MEDIUM%') AS medium_readings,
       count(*) FILTER (WHERE level LIKE 'HIGH%') AS high_readings,
       max(thi) AS max_thi, max(score) AS max_score, max(streak_min) AS max_streak_min,
       count(*) FILTER (WHERE level LIKE 'HIGH%') / count(*) AS high_share
FROM r GROUP BY site_id, CAST(ts AS DATE)
