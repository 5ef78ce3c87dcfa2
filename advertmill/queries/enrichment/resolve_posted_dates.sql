WITH texts AS (
    SELECT seq, lower(job_posted_time) AS posted, search_date::DATE AS anchor,
        try_cast(regexp_extract(posted, '([0-9]+)[\pZ\t-\r\x1c-\x1f\x85]?d', 1) AS INTEGER) AS age
    FROM raw_adverts
)
SELECT seq,
    CASE WHEN posted LIKE '%h ago%' OR posted LIKE '%m ago%' THEN anchor
         WHEN posted LIKE '%d ago%' THEN if(age <= anchor - DATE '0001-01-01', anchor - age, NULL)
         WHEN regexp_full_match(posted, '[0-9]{1,2} [a-z]{3} [0-9]{4}') AND posted NOT LIKE '%0000'
             THEN try_strptime(posted, '%d %b %Y')::DATE
    END AS posted_date,
    strftime(posted_date, '%Y-%m-%d') AS posted_day,
    strftime(posted_date, '%Y-%m') AS posted_month
FROM texts
