-- Plain mean chicken count per site and two-day period starting 2025-06-02.
SELECT site_id,
       DATE '2025-06-02' + CAST(2 * floor((CAST(ts AS DATE) - DATE '2025-06-02') / 2) AS INTEGER) AS period,
       avg(number_of_chickens) AS mean_count, count(*) AS n
FROM cv_counts WHERE ts IS NOT NULL AND number_of_chickens IS NOT NULL
GROUP BY 1, 2
