SELECT seq,
    upper(term[1]) || lower(term[2:]) AS search_keywords,
    search_date::DATE AS search_date,
    if(job_work_type LIKE '%,%', 'Mixed', lower(job_work_type)) AS job_work_type,
    coalesce(job_salary, 'Unknown') AS job_salary
FROM (SELECT *, replace(coalesce(search_keywords, 'Unknown'), '-', ' ') AS term FROM raw_adverts)
