WITH named AS (
    SELECT *, regexp_extract(path, '(^|/)site([0-9]+)/(cam[0-9]+)/([0-9]{8}_[0-9]{6})\.([pP][nN][gG]|[jJ][pP][gG])$',
                             ['gap', 'site', 'camera', 'stamp', 'ext']) AS n
    FROM camera_images
), files AS (
    SELECT image_id, n.site::BIGINT AS site_id, n.camera AS camera, try_strptime(n.stamp, '%Y%m%d_%H%M%S') AS ts, content
    FROM named WHERE try_strptime(n.stamp, '%Y%m%d_%H%M%S') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, image_id DESC) = 1
), marked AS (
    SELECT *, octet_length(content) > 0 AND content = lag(content) OVER w AS same FROM files
    WINDOW w AS (PARTITION BY site_id, camera ORDER BY ts, image_id)
), runs AS (
    SELECT *, count(*) FILTER (NOT coalesce(same, false)) OVER (PARTITION BY site_id, camera ORDER BY ts, image_id) AS run FROM marked
)
SELECT site_id, camera, arg_min(image_id, (ts, image_id)) AS first_image_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pictures
FROM runs GROUP BY site_id, camera, run HAVING count(*) > 1
