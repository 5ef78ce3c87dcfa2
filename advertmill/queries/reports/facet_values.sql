-- uses: process_full
WITH by_term AS (SELECT * FROM process_full WHERE search_keywords = 'Data engineer'),
    by_place AS (SELECT * FROM by_term WHERE job_location = 'Port Averly Central'),
    by_industry AS (SELECT * FROM by_place WHERE job_classification = 'Software & Networks')
SELECT 'search_keywords' AS facet, search_keywords AS facet_value FROM process_full
UNION SELECT 'job_location', job_location FROM by_term
UNION SELECT 'job_classification', job_classification FROM by_place
UNION SELECT 'job_work_type', job_work_type FROM by_industry
