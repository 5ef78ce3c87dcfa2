-- uses: advert_labels, classify_adverts, process_full
WITH chosen AS (
    SELECT DISTINCT job_id, job_title, per_annum, per_annum > 0 AND per_annum < 600000 AS paid, {
        search_keywords: if(choice & 1 > 0, search_keywords, NULL),
        job_location: if(choice & 2 > 0, job_location, NULL),
        job_classification: if(choice & 4 > 0, job_classification, NULL),
        job_work_type: if(choice & 8 > 0, job_work_type, NULL)} AS selection
    FROM (SELECT *, unnest(range(16)) AS choice FROM process_full)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY selection) AS size,
        count(*) FILTER (paid) OVER (PARTITION BY selection) AS paid_size
    FROM chosen
), labelled AS (
    SELECT job_id, if(dictionary = 'Skill', 'skill', 'language') AS panel, label FROM advert_labels
    UNION ALL
    SELECT job_id, 'qualification', qualification_class FROM classify_adverts
), panels AS (
    SELECT selection, panel, label, count(*) AS adverts,
        round_even(10000 * count(*) / size, 0) / 100 AS measure, size AS based_on
    FROM sized JOIN labelled USING (job_id) GROUP BY selection, panel, label, size
    UNION ALL
    SELECT selection, unnest(['salary', 'title_count']), substring(job_title, 1, 35) AS label,
        count(*), avg(per_annum), paid_size
    FROM sized WHERE paid AND job_title IS NOT NULL GROUP BY selection, label, paid_size
)
SELECT selection.*, panel,
    row_number() OVER (
        PARTITION BY selection, panel ORDER BY if(panel = 'salary', measure, adverts) DESC, label
    )::INTEGER AS rank_no,
    label, adverts, measure, based_on
FROM panels
QUALIFY rank_no <= 100 OR panel NOT IN ('salary', 'title_count')
