WITH adverts AS (
    SELECT replace(coalesce(search_keywords, 'Unknown'), '-', ' ') AS term, search_location,
        if(job_posted_time <= search_date, job_posted_time, search_date) AS first_day, search_date
    FROM jobs
), days AS (
    SELECT *, first_day + unnest(generate_series(0, search_date - first_day))::INTEGER AS open_date
    FROM adverts
)
SELECT upper(term[1]) || lower(term[2:]) AS search_keywords, search_location, open_date,
    count(*) AS open_adverts,
    count(*) FILTER (open_date = first_day) AS first_day_adverts,
    count(*) FILTER (open_date = search_date) AS last_day_adverts
FROM days GROUP BY ALL
