-- The rows that the daily snapshots of the raw adverts hold.
SELECT *,
    replace(lower(search_keywords), ' ', '-') AS term_slug,
    replace(lower(search_location), ' ', '-') AS place_slug,
    search_date::DATE AS snapshot_day
FROM raw_adverts
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY term_slug, place_slug, snapshot_day, job_id ORDER BY seq) = 1
