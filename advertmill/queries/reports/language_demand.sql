-- uses: advert_labels, process_full
SELECT label, count(*) AS adverts,
    round_even(10000 * adverts / (SELECT count(*) FROM process_full), 0) / 100 AS share_pct,
    row_number() OVER (ORDER BY adverts DESC, label)::INTEGER AS rank_no
FROM advert_labels WHERE dictionary = 'Programming'
GROUP BY label
