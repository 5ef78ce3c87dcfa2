-- uses: enriched_raw_adverts, compact_snapshots
SELECT job_id, search_keywords, search_location, search_date, country, advertiser_name, job_title,
    job_status, job_listing_type, job_posted_time, job_area, job_location, job_classification,
    job_sub_classification, job_work_type, job_salary, posted_day, posted_month,
    pay_min, pay_max, per_annum, per_hour, per_day, skill, programming, qualification
FROM enriched_raw_adverts SEMI JOIN compact_snapshots USING (seq)
WHERE rules = 'basic'
