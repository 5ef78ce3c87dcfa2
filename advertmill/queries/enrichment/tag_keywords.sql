-- uses: normalize_text
SELECT job_id, coalesce(string_agg(DISTINCT label, ':' ORDER BY label), '') AS programming
FROM normalize_text
LEFT JOIN dictionaries
    ON dictionary = 'Programming' AND contains(' ' || normalized || ' ', ' ' || token || ' ')
GROUP BY job_id
