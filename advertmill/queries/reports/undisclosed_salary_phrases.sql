-- uses: process_full
SELECT weight, word, '#ff7f0e' AS color, 'https://search.example/?q=' || word AS url
FROM (
    SELECT count(*) AS weight, job_salary AS word FROM process_full
    WHERE per_annum = 0 AND job_salary != 'Unknown' AND regexp_matches(job_salary, '[A-Za-z]')
    GROUP BY word ORDER BY weight DESC, word LIMIT 25
)
WHERE NOT contains(word, '55k')
