-- uses: process_full
SELECT job_id, job_title, advertiser_name, job_location, job_salary, per_annum
FROM process_full
WHERE search_keywords = 'Data engineer' AND job_classification = 'Software & Networks'
    AND job_work_type = 'full time' AND per_annum BETWEEN 50000 AND 500000
    AND job_title ILIKE '%engineer%'
