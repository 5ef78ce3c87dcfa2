-- uses: classify_adverts
SELECT disclosure, count(*) AS adverts,
    round_even(1000 * adverts / (SELECT count(*) FROM classify_adverts), 0) / 10 AS share_pct
FROM classify_adverts GROUP BY disclosure
