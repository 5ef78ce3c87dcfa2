-- uses: clean_labels, resolve_posted_dates, description_tags, pay_text_figures
-- Every raw advert with clean labels, dates and tags, and with its pay under each set of rules.
SELECT *
FROM (SELECT * EXCLUDE (search_keywords, search_date, job_work_type, job_salary) FROM raw_adverts)
JOIN clean_labels USING (seq)
JOIN resolve_posted_dates USING (seq)
JOIN description_tags ON origin = 'page' AND id = seq
JOIN pay_text_figures ON pay_text = job_salary
