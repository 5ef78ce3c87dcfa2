-- uses: json_answers, extract_embedded_state
SELECT seq, kind,
    CASE WHEN status IS NULL THEN 'no_answer'
         WHEN status != 200 THEN 'bad_status'
         WHEN coalesce(body, '') = '' THEN 'empty_body'
         WHEN suffix(kind, '_api') AND seq NOT IN (SELECT seq FROM json_answers) THEN 'bad_json'
         WHEN kind IN ('search_page', 'job_page')
             AND seq NOT IN (SELECT seq FROM extract_embedded_state WHERE marker = 'SK_DL')
             THEN 'no_state'
         ELSE 'ok' END AS verdict,
    copies
FROM (SELECT seq, kind, status, body, count(*) AS copies FROM responses GROUP BY ALL)
