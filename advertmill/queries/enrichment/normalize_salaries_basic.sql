-- uses: pay_text_figures
SELECT seq, pay_min, pay_max, per_annum, per_hour, per_day
FROM raw_adverts JOIN pay_text_figures ON pay_text = coalesce(job_salary, 'Unknown')
WHERE rules = 'basic'
