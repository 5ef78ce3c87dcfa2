-- The tags of every stored description ('api', by job_id) and raw advert ('page', by seq).
WITH texts AS (
    SELECT 'api' AS origin, job_id AS id, job_description FROM jobs_descriptions
    UNION ALL
    SELECT 'page', seq, job_description FROM raw_adverts
), words AS (
    SELECT origin, id, unnest(regexp_split_to_array(
        lower(regexp_replace(job_description, '[^\pL\pN_\pZ\t-\r\x1c-\x1f\x85]', '', 'g')),
        '[\pZ\t-\r\x1c-\x1f\x85]+')) AS token
    FROM texts
), labels AS (
    SELECT DISTINCT origin, id, dictionary, label FROM words JOIN dictionaries USING (token)
)
SELECT origin, id,
    coalesce(string_agg(label, ':' ORDER BY label) FILTER (dictionary = 'Skill'), '') AS skill,
    coalesce(string_agg(label, ':' ORDER BY label) FILTER (dictionary = 'Programming'), '')
        AS programming,
    coalesce(string_agg(label, ':' ORDER BY label) FILTER (dictionary = 'Qualification'), '')
        AS qualification
FROM texts LEFT JOIN labels USING (origin, id)
GROUP BY origin, id
