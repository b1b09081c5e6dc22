-- Largest egg count per site and day.
SELECT site_id, CAST(ts AS DATE) AS day, max(egg_count) AS max_eggs, count(*) AS rows
FROM cv_counts WHERE ts IS NOT NULL AND egg_count IS NOT NULL
GROUP BY site_id, CAST(ts AS DATE)
