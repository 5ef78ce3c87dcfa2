-- uses: advert_labels, process_full
SELECT count(*) AS adverts,
    count(*) FILTER (per_annum > 0 AND per_annum < 600000) AS sane_pay_adverts,
    count(*) FILTER (per_annum BETWEEN 50000 AND 500000) AS valid_pay_adverts,
    (SELECT count(*) FROM advert_labels WHERE dictionary = 'Skill') AS skill_mentions,
    (SELECT count(*) FROM advert_labels WHERE dictionary = 'Programming') AS language_mentions
FROM process_full
