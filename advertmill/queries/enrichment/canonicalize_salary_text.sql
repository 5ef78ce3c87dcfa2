-- uses: pay_text_spellings
SELECT job_id, formatted AS salary_formatted
FROM jobs JOIN pay_text_spellings ON pay_text = coalesce(job_salary, 'Unknown')
WHERE rules = 'standard'
