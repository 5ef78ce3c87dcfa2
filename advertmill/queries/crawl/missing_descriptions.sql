SELECT job_id, row_number() OVER (ORDER BY job_id DESC) AS backlog_no
FROM jobs ANTI JOIN jobs_descriptions USING (job_id)
