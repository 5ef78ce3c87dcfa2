-- uses: advert_labels, process_full
WITH tags AS (
    SELECT job_id, dictionary || '/' || label AS tag,
        count(*) OVER (PARTITION BY dictionary, label) AS holders
    FROM advert_labels
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS adverts,
    a.holders AS adverts_a, b.holders AS adverts_b,
    count(*) * (SELECT count(*) FROM process_full) / (a.holders * b.holders) AS lift
FROM tags a JOIN tags b ON a.job_id = b.job_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.holders, b.holders
