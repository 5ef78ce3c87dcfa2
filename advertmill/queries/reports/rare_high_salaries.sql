-- uses: process_full
SELECT row_number() OVER (ORDER BY mean_pay, whole_title DESC)::INTEGER AS list_no,
    substring(whole_title, 1, 30) AS job_title, adverts, mean_pay
FROM (
    SELECT job_title AS whole_title, count(*) AS adverts, avg(per_annum) AS mean_pay
    FROM process_full WHERE per_annum BETWEEN 50000 AND 500000 AND job_title ILIKE '%data%'
    GROUP BY job_title HAVING adverts < 5 AND mean_pay > 300000
    ORDER BY mean_pay DESC, job_title LIMIT 30
)
