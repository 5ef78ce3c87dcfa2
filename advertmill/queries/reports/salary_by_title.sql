-- uses: process_full
SELECT substring(job_title, 1, 35) AS job_title, count(*) AS adverts,
    avg(per_annum) AS mean_per_annum, avg(per_hour) AS mean_per_hour, avg(per_day) AS mean_per_day
FROM process_full
WHERE per_annum > 0 AND per_annum < 600000 AND job_title IS NOT NULL
GROUP BY 1
