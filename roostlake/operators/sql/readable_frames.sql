-- Readable .jpg frames ranked per site by file name.
SELECT frame_id, site_id, ts, file_name, width, height,
       row_number() OVER (PARTITION BY site_id ORDER BY file_name, frame_id) AS rank
FROM camera_frames
WHERE lower(file_name) LIKE '%.jpg' AND width > 0 AND height > 0
