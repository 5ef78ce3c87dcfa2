-- uses: extract_search_ids
WITH hits AS (
    SELECT *, fetched_at::DATE AS search_date,
        least(100, min(total_hits) OVER (
            PARTITION BY search_keywords, search_location, fetched_at::DATE)) AS budget
    FROM extract_search_ids
), unseen AS (
    SELECT * FROM hits ANTI JOIN jobs_indexes USING (job_id)
    QUALIFY row_number() OVER (
        PARTITION BY search_keywords, search_location, search_date, job_id ORDER BY seq, pos) = 1
)
SELECT search_keywords, search_location, search_date, job_id,
    row_number() OVER (
        PARTITION BY search_keywords, search_location, search_date ORDER BY seq, pos
    )::INTEGER AS fetch_no
FROM unseen
QUALIFY fetch_no <= budget
