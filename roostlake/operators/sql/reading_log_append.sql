-- The reading log after one append of the stored readings that have a time: status columns absent
-- from the input take their defaults, and the date of ts is the partition value.
SELECT id, site_id, ts, temperature_c, humidity_pct, 'normal' AS temperature_status,
       'normal' AS humidity_status, 'full' AS feeder_status, 'full' AS waterer_status,
       CAST(ts AS DATE) AS date
FROM sensor_readings WHERE ts IS NOT NULL
