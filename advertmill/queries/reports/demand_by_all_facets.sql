-- uses: advert_labels, process_full
WITH selections AS (
    SELECT DISTINCT job_id,
        if(choice & 1 > 0, search_keywords, NULL) AS search_keywords,
        if(choice & 2 > 0, job_location, NULL) AS job_location,
        if(choice & 4 > 0, job_classification, NULL) AS job_classification,
        if(choice & 8 > 0, job_work_type, NULL) AS job_work_type
    FROM (SELECT *, unnest(range(16)) AS choice FROM process_full)
), sized AS (
    SELECT *, count(*) OVER (
        PARTITION BY search_keywords, job_location, job_classification, job_work_type) AS size
    FROM selections
)
SELECT search_keywords, job_location, job_classification, job_work_type, label,
    count(*) AS adverts, max(size) AS selection_adverts, 100 * count(*) / max(size) AS share_pct
FROM sized JOIN (SELECT job_id, label FROM advert_labels WHERE dictionary = 'Skill') USING (job_id)
GROUP BY ALL
