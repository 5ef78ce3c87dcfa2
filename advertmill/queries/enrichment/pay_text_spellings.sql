-- Every pay text of either advert table, rewritten under each set of rules.
WITH texts AS (
    SELECT coalesce(job_salary, 'Unknown') AS pay_text FROM jobs
    UNION
    SELECT coalesce(job_salary, 'Unknown') FROM raw_adverts
), spellings AS (
    SELECT pay_text, replace(lower(replace(pay_text, 'to', '-')), ',', '') AS plain,
        ['per hour', 'p. h.', 'p.h.', 'p/h', 'ph', '/hour', '/ hour', '/hr', '/h', 'perhour',
            'an hour'] AS hourly,
        ['per day', 'perday', 'p. d.', 'p.d.', 'p/d', 'a day', 'daily', '/day', 'pd', 'dr',
            'day rate', 'dayrate'] AS daily,
        ['per fortnight', 'perfortnight', 'p. fn.', 'p.fn.', 'p/fn', '2 weeks', '2weeks', '2-weeks',
            'a fortnight', 'a f.n.', 'a fn'] AS fortnightly,
        ['per week', 'perweek', 'p. wk.', 'p.wk.', 'p/wk', 'a week', 'a w.', 'a wk'] AS weekly,
        ['per annum', 'perannum', 'p. yr.', 'p.yr.', 'p/yr', 'per year', 'peryear', 'p.a.', 'pa',
            'p.a'] AS annual
    FROM texts
), steps AS (
    SELECT pay_text,
        regexp_replace(plain, '([0-9])[\pZ\t-\r\x1c-\x1f\x85]+([0-9])', '\1\2', 'g') AS s0,
        list_reduce([s0] || hourly, lambda t, old: replace(t, old, 'per hr')) AS s1,
        list_reduce([s1] || daily, lambda t, old: replace(t, old, 'per dy')) AS s2,
        list_reduce([s2] || fortnightly, lambda t, old: replace(t, old, 'per fn')) AS s3,
        list_reduce([s3] || weekly, lambda t, old: replace(t, old, 'per w')) AS s4,
        list_reduce([s4] || annual, lambda t, old: replace(t, old, 'per yr')) AS s5,
        replace(plain, 'k', '000') AS b0,
        list_reduce([b0] || hourly[:4], lambda t, old: replace(t, old, 'per hr')) AS b1,
        list_reduce([b1] || daily[:5], lambda t, old: replace(t, old, 'per dy')) AS b2,
        list_reduce([b2] || fortnightly[:5], lambda t, old: replace(t, old, 'per fn')) AS b3
    FROM spellings
), rewritten AS (
    SELECT pay_text, 'standard' AS rules, replace(s5, 'k', '000') AS formatted FROM steps
    UNION ALL
    SELECT pay_text, 'basic', b3 FROM steps
    UNION ALL
    SELECT pay_text, 'corrected', coalesce(array_to_string(list_transform(
        regexp_extract_all(s5, '(?s)[0-9]\.[0-9]{1,3}k|.'),
        lambda piece: CASE WHEN length(piece) > 1 THEN piece[1] || rpad(piece[3:-2], 3, '0')
                           ELSE replace(piece, 'k', '000') END), ''), '')
    FROM steps
)
SELECT pay_text, rules, if(pay_text = 'Unknown', pay_text, formatted) AS formatted FROM rewritten
