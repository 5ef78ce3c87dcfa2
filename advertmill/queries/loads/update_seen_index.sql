SELECT job_id, scrape_date, false AS added FROM jobs_indexes
UNION ALL
SELECT job_id, min(search_date), true
FROM raw_adverts ANTI JOIN jobs_indexes USING (job_id)
WHERE job_id IS NOT NULL
GROUP BY job_id
