-- Daytime frames (07:00-19:00) with at least one chicken.
SELECT * FROM (
  SELECT f.frame_id, f.site_id, f.ts,
         CAST(count(*) FILTER (WHERE b.label = 'chicken') AS INTEGER) AS chickens,
         CAST(count(*) FILTER (WHERE b.label = 'egg') AS INTEGER) AS eggs
  FROM camera_frames f LEFT JOIN frame_boxes b ON b.frame_id = f.frame_id
  WHERE lower(f.file_name) LIKE '%.jpg' AND f.width > 0 AND f.height > 0
  GROUP BY f.frame_id, f.site_id, f.ts
) WHERE hour(ts) >= 7 AND hour(ts) < 19 AND chickens >= 1
