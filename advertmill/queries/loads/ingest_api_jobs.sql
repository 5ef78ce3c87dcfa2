-- uses: flatten_search_results
SELECT * EXCLUDE (seq, pos) FROM flatten_search_results
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq DESC, pos DESC) = 1
UNION ALL BY NAME
SELECT * FROM jobs ANTI JOIN flatten_search_results USING (job_id)
