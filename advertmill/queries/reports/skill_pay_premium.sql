-- uses: advert_labels, process_full
WITH asked AS (
    SELECT DISTINCT search_keywords, label FROM advert_labels
    WHERE dictionary = 'Skill' AND per_annum BETWEEN 50000 AND 500000
), compared AS (
    SELECT search_keywords, label, per_annum, list_contains(string_split(skill, ':'), label) AS asks
    FROM asked JOIN process_full USING (search_keywords)
    WHERE per_annum BETWEEN 50000 AND 500000
)
SELECT search_keywords, label,
    count(*) FILTER (asks) AS adverts_with, avg(per_annum) FILTER (asks) AS mean_pay_with,
    count(*) FILTER (NOT asks) AS adverts_without,
    avg(per_annum) FILTER (NOT asks) AS mean_pay_without,
    mean_pay_with / mean_pay_without AS pay_ratio
FROM compared GROUP BY search_keywords, label
