-- Gaps of more than 15 minutes between consecutive readings of a site.
WITH o AS (
  SELECT site_id, ts, lag(ts) OVER (PARTITION BY site_id ORDER BY ts, id) AS prev_ts
  FROM sensor_readings WHERE ts IS NOT NULL
)
SELECT site_id, prev_ts AS gap_start, ts AS gap_end, epoch(ts - prev_ts) AS gap_s
FROM o WHERE epoch(ts - prev_ts) > 900
