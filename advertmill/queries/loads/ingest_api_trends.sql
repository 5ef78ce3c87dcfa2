-- uses: flatten_related_searches
SELECT keywords, search_location, search_date, total_jobs
FROM (SELECT * FROM flatten_related_searches UNION ALL BY NAME SELECT * FROM jobs_trends)
QUALIFY row_number() OVER (
    PARTITION BY keywords, search_location, search_date ORDER BY seq DESC NULLS LAST, pos DESC) = 1
