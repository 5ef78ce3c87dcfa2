-- uses: json_answers
WITH items AS (
    SELECT * EXCLUDE (answer), unnest(answer -> '$.relatedSearches[*]') AS item,
        generate_subscripts(answer -> '$.relatedSearches[*]', 1)::INTEGER AS pos
    FROM json_answers WHERE kind = 'related_api'
)
SELECT seq, pos, search_keywords AS searched,
    if(json_type(item, '$.keywords') IN ('OBJECT', 'ARRAY'), NULL, item ->> '$.keywords')
        AS keywords,
    search_location, search_date,
    try_cast(regexp_extract(item -> '$.totalJobs', '^-?[0-9]+$') AS BIGINT) AS total_jobs
FROM items
WHERE json_type(item) = 'OBJECT'
