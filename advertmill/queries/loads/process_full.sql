-- uses: tag_all_dictionaries, normalize_salaries
SELECT * EXCLUDE (term) REPLACE (
    upper(term[1]) || lower(term[2:]) AS search_keywords,
    if(job_work_type LIKE '%,%', 'Mixed', lower(job_work_type)) AS job_work_type,
    coalesce(job_salary, 'Unknown') AS job_salary)
FROM (SELECT *, replace(coalesce(search_keywords, 'Unknown'), '-', ' ') AS term FROM jobs)
JOIN tag_all_dictionaries USING (job_id)
JOIN normalize_salaries USING (job_id)
