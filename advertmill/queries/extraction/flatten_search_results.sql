-- uses: json_answers
WITH items AS (
    SELECT seq, search_date, unnest(answer -> '$.data[*]') AS item,
        generate_subscripts(answer -> '$.data[*]', 1)::INTEGER AS pos
    FROM json_answers WHERE kind = 'search_api'
)
SELECT seq, pos,
    try_cast(regexp_extract(item ->> '$.id', '^[0-9]{1,18}$') AS BIGINT) AS job_id,
    item ->> '$.advertiser.description' AS advertiser_name,
    item ->> '$.classification.description' AS job_classification,
    item ->> '$.subClassification.description' AS job_sub_classification,
    try_cast(regexp_extract(item ->> '$.listingDate', '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)
        AS job_posted_time,
    item ->> '$.location' AS search_location,
    item ->> '$.jobLocation.countryCode' AS country,
    item ->> '$.roleId' AS search_keywords,
    item ->> '$.title' AS job_title,
    item ->> '$.salary' AS job_salary,
    item ->> '$.teaser' AS short_description,
    item ->> '$.workType' AS job_work_type,
    item ->> '$.suburb' AS job_location,
    item ->> '$.area' AS job_area,
    search_date
FROM items
