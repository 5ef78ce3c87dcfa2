-- uses: process_full
SELECT job_work_type, count(*) AS adverts,
    round_even(100 * sum(per_annum) / count(*), 0) / 100 AS mean_pay
FROM process_full WHERE per_annum BETWEEN 50000 AND 500000 AND job_work_type IS NOT NULL
GROUP BY job_work_type
