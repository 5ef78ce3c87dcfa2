-- uses: salary_by_title
SELECT ranked_by,
    row_number() OVER (
        PARTITION BY ranked_by
        ORDER BY if(ranked_by = 'salary', mean_per_annum, adverts) DESC, job_title
    )::INTEGER AS rank_no,
    job_title, adverts, mean_per_annum
FROM (SELECT *, unnest(['salary', 'count']) AS ranked_by FROM salary_by_title)
QUALIFY rank_no <= 100
