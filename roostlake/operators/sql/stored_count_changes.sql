-- Stored count rows that differ from the previous row of their site (first rows kept).
WITH o AS (
  SELECT id, site_id, ts, number_of_chickens, egg_count,
         lag(number_of_chickens) OVER w AS pc, lag(egg_count) OVER w AS pe,
         row_number() OVER w AS rn
  FROM cv_counts WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY site_id ORDER BY ts, id)
)
SELECT id, site_id, ts, number_of_chickens, egg_count FROM o
WHERE rn = 1 OR number_of_chickens IS DISTINCT FROM pc OR egg_count IS DISTINCT FROM pe
