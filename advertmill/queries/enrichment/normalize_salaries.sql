-- uses: pay_text_figures
SELECT job_id, pay_min, pay_max, per_annum, per_hour, per_day, salary_formatted
FROM jobs JOIN pay_text_figures ON pay_text = coalesce(job_salary, 'Unknown')
WHERE rules = 'standard'
