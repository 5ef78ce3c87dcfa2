-- uses: common_title_salaries, rare_high_salaries, salary_by_skill, salary_by_language
SELECT *, (SELECT count(*) FROM process_full WHERE per_annum BETWEEN 50000 AND 500000) AS based_on
FROM (
    SELECT 'common_title' AS panel, list_no, job_title AS label, adverts, mean_pay
    FROM common_title_salaries
    UNION ALL SELECT 'rare_title', list_no, job_title, adverts, mean_pay FROM rare_high_salaries
    UNION ALL SELECT 'skill', list_no, label, adverts, mean_pay FROM salary_by_skill
    UNION ALL SELECT 'language', list_no, label, adverts, mean_pay FROM salary_by_language
)
