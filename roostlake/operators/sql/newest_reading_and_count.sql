-- Newest reading and newest count per site (ties: largest id).
WITH r AS (
  SELECT site_id, id AS reading_id, ts AS reading_ts, temperature_c, humidity_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts DESC, id DESC) AS rn
    FROM sensor_readings WHERE ts IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT site_id, id AS count_id, ts AS count_ts, number_of_chickens, egg_count FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts DESC, id DESC) AS rn
    FROM cv_counts WHERE ts IS NOT NULL) WHERE rn = 1
)
SELECT coalesce(r.site_id, c.site_id) AS site_id, reading_id, reading_ts, temperature_c, humidity_pct,
       count_id, count_ts, number_of_chickens, egg_count
FROM r FULL OUTER JOIN c ON r.site_id = c.site_id
