-- uses: json_answers
WITH figures AS (
    SELECT *, list_transform(
        json_extract(answer, [
            '$.solMetadata.pageNumber', '$.totalPages', '$.totalCount', '$.solMetadata.totalJobCount'
        ]),
        lambda figure: try_cast(regexp_extract(figure, '^-?[0-9]+$') AS BIGINT)) AS numbers
    FROM json_answers WHERE kind = 'search_api' AND json_type(answer) = 'OBJECT'
)
SELECT seq, search_keywords, search_location, search_date,
    numbers[1] AS page_number, numbers[2] AS total_pages,
    numbers[3] AS total_count, numbers[4] AS total_job_count,
    if(json_type(answer, '$.data') = 'ARRAY', json_array_length(answer, '$.data'), NULL)::INTEGER
        AS listed
FROM figures
