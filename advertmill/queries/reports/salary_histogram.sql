-- uses: process_full
WITH bins AS (
    SELECT (n + 1)::INTEGER AS bin_no, 50000 + 4500 * n AS bin_from, bin_from + 4500 AS bin_to
    FROM range(100) steps(n)
)
SELECT bins.*, count(job_id) AS adverts
FROM bins
LEFT JOIN process_full
    ON per_annum >= bin_from AND (per_annum < bin_to OR per_annum = 500000 AND bin_no = 100)
GROUP BY ALL
