-- uses: enriched_raw_adverts
SELECT job_id, search_keywords, search_location, search_date, country, advertiser_name, job_title,
    job_status, job_listing_type, posted_date AS job_posted_time, job_area, job_location,
    job_classification, job_sub_classification, job_work_type, job_salary,
    skill, programming, qualification,
    pay_min, pay_max, per_annum, per_hour, per_day, salary_formatted
FROM enriched_raw_adverts
WHERE rules = 'standard' AND job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq) = 1
