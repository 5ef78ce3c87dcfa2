-- uses: process_full
SELECT job_id, job_salary, salary_formatted
FROM process_full WHERE per_annum = 0 AND job_salary != 'Unknown'
