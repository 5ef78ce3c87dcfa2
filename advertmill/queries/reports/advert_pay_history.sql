-- uses: flatten_search_results
WITH numbered AS (
    SELECT job_id, job_salary, search_date,
        row_number() OVER (PARTITION BY job_id ORDER BY search_date, seq, pos) AS place,
        row_number() OVER (PARTITION BY job_id, job_salary ORDER BY search_date, seq, pos) AS repeat
    FROM flatten_search_results WHERE job_id IS NOT NULL
)
SELECT job_id,
    row_number() OVER (PARTITION BY job_id ORDER BY min(place))::INTEGER AS version_no,
    job_salary, min(search_date) AS first_seen, max(search_date) AS last_seen, count(*) AS sightings,
    row_number() OVER (PARTITION BY job_id ORDER BY min(place) DESC) = 1 AS is_current
FROM numbered
GROUP BY job_id, job_salary, place - repeat
