-- uses: json_answers
WITH records AS (
    SELECT seq, unnest(answer -> '$[0].campaigns[*]') AS item,
        generate_subscripts(answer -> '$[0].campaigns[*]', 1)::INTEGER AS pos
    FROM json_answers WHERE kind = 'campaigns_api'
)
SELECT seq, pos,
    try_cast(regexp_extract(item ->> '$.id', '^-?[0-9]+$') AS BIGINT) AS id,
    item ->> '$.title' AS title,
    item ->> '$.employer.name' AS employer_name,
    item ->> '$.employer.office.city' AS employer_office_city,
    item ->> '$.dates.opens' AS dates_opens,
    item ->> '$.dates.closes' AS dates_closes,
    if(json_type(item, '$.disciplines') = 'ARRAY',
       coalesce(array_to_string(item ->> '$.disciplines[*]', ':'), ''), NULL) AS disciplines,
    try_cast(item ->> '$.remote' AS BOOLEAN) AS remote
FROM records
