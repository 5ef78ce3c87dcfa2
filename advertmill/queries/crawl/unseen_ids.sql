-- uses: extract_search_ids
SELECT job_id, min(seq) AS seq
FROM extract_search_ids ANTI JOIN jobs_indexes USING (job_id)
GROUP BY job_id
