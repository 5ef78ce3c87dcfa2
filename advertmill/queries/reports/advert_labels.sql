-- uses: process_full
-- Every processed advert once for each of its skill and language labels.
SELECT * FROM (
    SELECT *, 'Skill' AS dictionary, unnest(string_split(skill, ':')) AS label FROM process_full
    UNION ALL
    SELECT *, 'Programming', unnest(string_split(programming, ':')) FROM process_full
)
WHERE label != ''
