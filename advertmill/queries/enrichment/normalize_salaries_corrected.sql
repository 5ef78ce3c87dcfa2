-- uses: pay_text_figures, normalize_salaries
SELECT job_id, fixed.pay_min, fixed.pay_max, fixed.per_annum, fixed.per_hour, fixed.per_day,
    abs(fixed.per_annum - published.per_annum) > 0.5 AS changed
FROM jobs
JOIN normalize_salaries published USING (job_id)
JOIN pay_text_figures fixed ON pay_text = coalesce(job_salary, 'Unknown')
WHERE rules = 'corrected'
