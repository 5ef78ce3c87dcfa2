-- uses: advert_labels, process_full
WITH sizes AS (
    SELECT job_id, count(*) OVER (PARTITION BY search_keywords, search_location) AS size
    FROM process_full
)
SELECT search_keywords, search_location,
    row_number() OVER (
        PARTITION BY search_keywords, search_location ORDER BY count(*) DESC, label
    )::INTEGER AS rank_no,
    label, count(*) AS adverts, 100 * count(*) / max(size) AS share_pct
FROM advert_labels JOIN sizes USING (job_id)
WHERE dictionary = 'Skill'
GROUP BY search_keywords, search_location, label
QUALIFY rank_no <= 5
