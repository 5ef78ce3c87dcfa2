-- Each answered API response whose body is a JSON object or array, once.
SELECT DISTINCT seq, kind, search_keywords, search_location, fetched_at::DATE AS search_date,
    if(json_valid(body), body, 'null')::JSON AS answer
FROM responses
WHERE status = 200 AND suffix(kind, '_api') AND json_type(answer) IN ('OBJECT', 'ARRAY')
