-- uses: normalize_text
WITH seen AS (
    SELECT DISTINCT job_id, unnest(regexp_split_to_array(
        lower(regexp_replace(job_description, '[^\pL\pN_\pZ\t-\r\x1c-\x1f\x85]', '', 'g')),
        '[\pZ\t-\r\x1c-\x1f\x85]+')) AS word
    FROM jobs_descriptions
), missed AS (
    SELECT job_id, unnest(string_split(normalized, ' ')) AS word FROM normalize_text
    EXCEPT FROM seen
), mentions AS (
    SELECT word, 'seen' AS way, NULL AS label FROM seen WHERE word != ''
    UNION ALL
    SELECT word, 'missed', NULL FROM missed WHERE word != ''
    UNION ALL
    SELECT DISTINCT token, 'listed', dictionary || '/' || label FROM dictionaries
)
SELECT word, coalesce(string_agg(label, ':' ORDER BY label), '') AS labels,
    count(*) FILTER (way = 'seen') AS adverts, count(*) FILTER (way = 'missed') AS missed_adverts,
    CASE WHEN labels = '' THEN 'unlisted'
         WHEN adverts > 0 THEN 'used'
         WHEN regexp_matches(word, '[^\pL\pN_]') THEN 'unmatchable'
         ELSE 'unused' END AS verdict
FROM mentions GROUP BY word
