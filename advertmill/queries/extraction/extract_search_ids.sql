-- uses: extract_embedded_state
WITH entries AS (
    SELECT seq, unnest(state_json ->> '$.results.jobIds[*]') AS entry,
        generate_subscripts(state_json ->> '$.results.jobIds[*]', 1)::INTEGER AS pos
    FROM extract_embedded_state WHERE kind = 'search_page' AND marker = 'REDUX_DATA'
), totals AS (
    SELECT seq, coalesce(state_json ->> '$.jobsCount', state_json ->> '$.searchTotalCount') AS total
    FROM extract_embedded_state WHERE marker = 'SK_DL'
)
SELECT DISTINCT seq, pos, try_cast(entry AS BIGINT) AS job_id,
    try_cast(regexp_extract(total, '^[0-9]{1,18}$') AS BIGINT) AS total_hits,
    search_keywords, search_location, fetched_at
FROM entries JOIN responses USING (seq) LEFT JOIN totals USING (seq)
WHERE regexp_full_match(entry, '[0-9]{1,18}')
