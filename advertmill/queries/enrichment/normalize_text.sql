SELECT job_id, lower(regexp_replace(job_description, '[^\pL\pN_]+', ' ', 'g')) AS normalized
FROM jobs_descriptions
