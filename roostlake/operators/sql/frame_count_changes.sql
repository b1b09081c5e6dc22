-- Change-only log of gated frame counts: a site's first daytime frame with chickens, then each
-- one whose (chickens, eggs) differs from the previous gated frame's, in (ts, frame_id) order.
WITH g AS (
  SELECT * FROM (
    SELECT f.frame_id, f.site_id, f.ts,
           CAST(count(*) FILTER (WHERE b.label = 'chicken') AS INTEGER) AS chickens,
           CAST(count(*) FILTER (WHERE b.label = 'egg') AS INTEGER) AS eggs
    FROM camera_frames f LEFT JOIN frame_boxes b ON b.frame_id = f.frame_id
    WHERE lower(f.file_name) LIKE '%.jpg' AND f.width > 0 AND f.height > 0
    GROUP BY f.frame_id, f.site_id, f.ts
  ) WHERE hour(ts) >= 7 AND hour(ts) < 19 AND chickens >= 1
), l AS (
  SELECT *, lag(chickens) OVER w AS pc, lag(eggs) OVER w AS pe,
         row_number() OVER w AS rn
  FROM g WINDOW w AS (PARTITION BY site_id ORDER BY ts, frame_id)
)
SELECT site_id, ts, frame_id, chickens AS number_of_chickens, eggs AS egg_count
FROM l WHERE rn = 1 OR chickens <> pc OR eggs <> pe
