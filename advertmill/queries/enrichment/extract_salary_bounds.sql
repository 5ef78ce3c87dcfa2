-- uses: pay_text_bounds
SELECT job_id, low, high
FROM jobs JOIN pay_text_bounds ON pay_text = coalesce(job_salary, 'Unknown')
WHERE rules = 'standard'
