SELECT *,
    (search_date - lag(search_date) OVER series)::INTEGER AS days_since_previous,
    total_jobs - lag(total_jobs) OVER series AS jobs_change,
    avg(total_jobs) OVER (series RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS mean_7d
FROM jobs_trends
WHERE total_jobs IS NOT NULL
WINDOW series AS (PARTITION BY keywords, search_location ORDER BY search_date)
