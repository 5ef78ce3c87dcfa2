-- uses: description_tags
SELECT id AS job_id, skill, programming, qualification FROM description_tags WHERE origin = 'api'
