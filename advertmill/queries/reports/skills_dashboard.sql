-- uses: advert_labels, classify_adverts, process_full
WITH chosen AS (
    SELECT * FROM process_full WHERE search_keywords = 'Data engineer'
), paid AS (
    SELECT * FROM chosen WHERE per_annum > 0 AND per_annum < 600000
), labelled AS (
    SELECT job_id, if(dictionary = 'Skill', 'skill', 'language') AS panel, label FROM advert_labels
    UNION ALL
    SELECT job_id, 'qualification', qualification_class FROM classify_adverts
), panels AS (
    SELECT panel, label, count(*) AS adverts,
        round_even(10000 * count(*) / (SELECT count(*) FROM chosen), 0) / 100 AS measure,
        (SELECT count(*) FROM chosen) AS based_on
    FROM labelled SEMI JOIN chosen USING (job_id) GROUP BY panel, label
    UNION ALL
    SELECT 'salary', substring(job_title, 1, 35), count(*), avg(per_annum),
        (SELECT count(*) FROM paid)
    FROM paid WHERE job_title IS NOT NULL GROUP BY 2
)
SELECT panel,
    row_number() OVER (
        PARTITION BY panel ORDER BY if(panel = 'salary', measure, adverts) DESC, label
    )::INTEGER AS rank_no,
    label, adverts, measure, based_on
FROM panels
QUALIFY rank_no <= 10
