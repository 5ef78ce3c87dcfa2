-- uses: pay_text_bounds
-- The repaired bounds and the annual figures of every pay text under each set of rules.
WITH ordered AS (
    SELECT * REPLACE (
        CASE WHEN rules = 'corrected' AND (low = 0 OR low > high AND low < 100 * high) THEN high
             ELSE low END AS low,
        CASE WHEN rules = 'corrected' AND (high = 0 OR low > high AND low < 100 * high) THEN low
             ELSE high END AS high)
    FROM pay_text_bounds
), low_repaired AS (
    SELECT * REPLACE (
        if(rules != 'basic' AND low < high / 1000 AND high < 1000000, low * 1000, low) AS low,
        if(rules != 'basic' AND low < high / 1000 AND high > 1000000, high / 1000, high) AS high)
    FROM ordered
), repaired AS (
    SELECT * REPLACE (
        if(rules != 'basic' AND high < low AND low > 1000000, low / 1000, low) AS low,
        if(rules != 'basic' AND high < low AND low < 1000000, high * 1000, high) AS high)
    FROM low_repaired
)
SELECT pay_text, rules, low, high,
    low * multiplier AS pay_min,
    high * multiplier AS pay_max,
    if(rules = 'basic', middle, floor((low + high) / 2)) * multiplier AS per_annum,
    floor(per_annum / 1976) AS per_hour,
    floor(per_annum / 260) AS per_day,
    formatted AS salary_formatted
FROM repaired
