-- uses: advert_labels, process_full
WITH top_skills AS (
    SELECT advertiser_name AS advertiser, label FROM advert_labels WHERE dictionary = 'Skill'
    GROUP BY advertiser_name, label
    QUALIFY row_number() OVER (PARTITION BY advertiser_name ORDER BY count(*) DESC, label) = 1
)
SELECT advertiser_name, count(*) AS adverts, count(DISTINCT job_title) AS titles,
    count(*) FILTER (per_annum BETWEEN 50000 AND 500000) AS valid_pay_adverts,
    median(per_annum) FILTER (per_annum BETWEEN 50000 AND 500000) AS median_pay,
    min(label) AS top_skill
FROM process_full LEFT JOIN top_skills ON advertiser IS NOT DISTINCT FROM advertiser_name
GROUP BY advertiser_name
