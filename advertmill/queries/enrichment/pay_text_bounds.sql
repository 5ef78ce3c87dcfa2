-- uses: pay_text_spellings
-- The bounds and the period of every pay text under each set of rules.
WITH texts AS (
    SELECT *, string_split(formatted, '-') AS parts,
        '\$[\pZ\t-\r\x1c-\x1f\x85]?([0-9]+)' AS dollars,
        regexp_extract_all(formatted, if(rules = 'basic', '([0-9]+)', dollars), 1)::DOUBLE[] AS listed
    FROM pay_text_spellings
), amounts AS (
    SELECT pay_text, rules, unnest(listed) AS amount, generate_subscripts(listed, 1) AS place
    FROM texts
), partners AS (
    SELECT pay_text, rules, a.amount AS paired_low, b.amount AS paired_high
    FROM amounts a JOIN amounts b USING (pay_text, rules)
    WHERE b.place > a.place AND least(a.amount, b.amount) > 20
        AND a.amount / b.amount > 0.5 AND a.amount / b.amount < 2
    QUALIFY row_number() OVER (PARTITION BY pay_text, rules ORDER BY a.place DESC, b.place) = 1
), bounds AS (
    SELECT pay_text, rules, formatted,
        try_cast(regexp_extract(parts[1], dollars, 1) AS DOUBLE) AS on_left,
        try_cast(regexp_extract(parts[2], '[0-9]+') AS DOUBLE) AS on_right,
        coalesce(CASE len(parts) WHEN 1 THEN listed[1] WHEN 2 THEN if(on_left >= 20, on_left, 0)
                 ELSE paired_low END, 0) AS low,
        coalesce(CASE len(parts) WHEN 1 THEN listed[1] WHEN 2 THEN if(on_right >= 20, on_right, 0)
                 ELSE paired_high END, 0) AS high
    FROM texts LEFT JOIN partners USING (pay_text, rules)
)
SELECT pay_text, rules, formatted, low, high,
    if(low = 0 OR high = 0, low + high, floor((low + high) / 2)) AS middle,
    CASE WHEN middle = 0 THEN 'none'
         WHEN low > 1000000 OR high > 1000000 THEN 'thousand'
         WHEN rules = 'basic' THEN CASE
             WHEN formatted LIKE '%per hr%' AND middle < 999 THEN 'hour'
             WHEN formatted LIKE '%per dy%' AND middle < 4000 THEN 'day'
             WHEN formatted LIKE '%per fn%' AND middle < 40000 THEN 'fortnight'
             ELSE 'year' END
         WHEN formatted LIKE '%per yr%' THEN 'year'
         WHEN formatted LIKE '%per hr%' AND middle < 400 THEN 'hour'
         WHEN formatted LIKE '%per dy%' AND middle < 4000 THEN 'day'
         WHEN rules = 'corrected' AND formatted LIKE '%per w%' AND middle < 20000 THEN 'week'
         WHEN formatted LIKE '%per fn%' AND middle < 30000 THEN 'fortnight'
         WHEN middle < 400 THEN 'hour'
         WHEN middle > 400 AND middle < 4000 THEN 'day'
         ELSE 'year' END AS pay_period,
    CASE pay_period WHEN 'none' THEN 0 WHEN 'thousand' THEN 0.001 WHEN 'hour' THEN 1976
        WHEN 'day' THEN 260 WHEN 'week' THEN 52 WHEN 'fortnight' THEN 26 ELSE 1
    END::DOUBLE AS multiplier
FROM bounds
