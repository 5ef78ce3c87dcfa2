-- uses: advert_labels, process_full
WITH RECURSIVE singles AS (
    SELECT dictionary || '/' || label AS tag, list(job_id) AS holders,
        (SELECT count(*) FROM process_full) AS total
    FROM advert_labels GROUP BY tag HAVING count(*) >= 2 AND 200 * count(*) >= total
), sets(tags, ids, total) AS (
    SELECT [tag], holders, total FROM singles
    UNION ALL
    SELECT list_append(tags, tag), list_intersect(ids, holders) AS shared, sets.total
    FROM sets JOIN singles ON tag > tags[-1]
    WHERE len(shared) >= 2 AND 200 * len(shared) >= sets.total
)
SELECT array_to_string(tags, ':') AS tags, len(sets.tags)::INTEGER AS set_size, len(ids) AS adverts,
    100 * len(ids) / total AS share_pct
FROM sets
