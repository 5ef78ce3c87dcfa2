-- uses: normalize_text
SELECT job_id,
    coalesce(string_agg(token, ' ' ORDER BY token) FILTER (dictionary = 'Skill'), '') AS skills,
    coalesce(string_agg(token, ' ' ORDER BY token) FILTER (dictionary = 'Programming'), '')
        AS programming_languages,
    coalesce(string_agg(token, ' ' ORDER BY token) FILTER (dictionary = 'Qualification'), '')
        AS qualifications
FROM normalize_text LEFT JOIN dictionaries ON contains(' ' || normalized || ' ', ' ' || token || ' ')
GROUP BY job_id
