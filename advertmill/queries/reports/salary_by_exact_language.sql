-- uses: advert_labels
SELECT *, row_number() OVER (ORDER BY mean_pay, label DESC)::INTEGER AS list_no
FROM (
    SELECT label, count(*) AS adverts,
        round_even(100 * sum(per_annum) / count(*), 0) / 100 AS mean_pay
    FROM advert_labels WHERE dictionary = 'Programming' AND per_annum BETWEEN 50000 AND 500000
    GROUP BY label HAVING adverts > 10
    ORDER BY mean_pay DESC, label LIMIT 30
)
