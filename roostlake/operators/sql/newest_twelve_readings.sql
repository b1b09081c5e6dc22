-- The twelve newest readings of each site, newest first.
SELECT site_id, CAST(rank AS INTEGER) AS rank, id, ts, temperature_c, humidity_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts DESC, id DESC) AS rank
  FROM sensor_readings WHERE ts IS NOT NULL
) WHERE rank <= 12
