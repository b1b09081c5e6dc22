-- Readings whose feeder level rose more than 30 points over the previous reading.
WITH o AS (
  SELECT site_id, id, ts, feeder_pct,
         lag(feeder_pct) OVER (PARTITION BY site_id ORDER BY ts, id) AS before
  FROM sensor_readings WHERE ts IS NOT NULL AND feeder_pct IS NOT NULL
)
SELECT site_id, id, ts, before, feeder_pct AS after FROM o WHERE feeder_pct - before > 30
