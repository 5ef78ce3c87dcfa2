-- uses: pay_text_figures
SELECT job_id, low, high
FROM jobs JOIN pay_text_figures ON pay_text = coalesce(job_salary, 'Unknown')
WHERE rules = 'standard'
