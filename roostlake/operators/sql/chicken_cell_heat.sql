-- Heat per 16-pixel cell, site and two-day period: each chicken box of a readable frame adds 1 to
-- every cell of the frame whose centre lies in [x1, x2) x [y1, y2).
WITH f AS (
  SELECT frame_id, site_id, width, height,
         DATE '2025-06-02' + CAST(2 * floor((CAST(ts AS DATE) - DATE '2025-06-02') / 2.0) AS INTEGER) AS period
  FROM camera_frames
  WHERE lower(file_name) LIKE '%.jpg' AND width > 0 AND height > 0
), b AS (
  SELECT f.site_id, f.period,
         greatest(0, CAST(ceil((x1 - 8) / 16.0) AS INTEGER)) AS xlo,
         least(f.width // 16, CAST(ceil((x2 - 8) / 16.0) AS INTEGER)) AS xhi,
         greatest(0, CAST(ceil((y1 - 8) / 16.0) AS INTEGER)) AS ylo,
         least(f.height // 16, CAST(ceil((y2 - 8) / 16.0) AS INTEGER)) AS yhi
  FROM frame_boxes x JOIN f ON x.frame_id = f.frame_id
  WHERE x.label = 'chicken'
)
SELECT site_id, period, CAST(cx AS INTEGER) AS x, CAST(cy AS INTEGER) AS y, CAST(count(*) AS DOUBLE) AS heat
FROM b, LATERAL (SELECT unnest(range(b.xlo, greatest(b.xlo, b.xhi))) AS cx) xs,
        LATERAL (SELECT unnest(range(b.ylo, greatest(b.ylo, b.yhi))) AS cy) ys
GROUP BY site_id, period, cx, cy
