-- uses: classify_adverts
SELECT qualification_class, count(*) AS adverts,
    round_even(10000 * adverts / (SELECT count(*) FROM classify_adverts), 0) / 100 AS share_pct
FROM classify_adverts GROUP BY qualification_class
