-- uses: process_full
SELECT *, row_number() OVER (ORDER BY mean_pay, job_title DESC)::INTEGER AS list_no
FROM (
    SELECT job_title, count(*) AS adverts, avg(per_annum) AS mean_pay
    FROM process_full WHERE per_annum BETWEEN 50000 AND 500000 AND job_title ILIKE '%engineer%'
    GROUP BY job_title HAVING adverts > 5
    ORDER BY mean_pay DESC, job_title LIMIT 30
)
