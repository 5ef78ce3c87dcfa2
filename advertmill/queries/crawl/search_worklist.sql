-- uses: flatten_page_metadata
WITH announced AS (
    SELECT search_keywords AS title, search_location AS place, arg_max(total_pages, seq) AS pages
    FROM flatten_page_metadata WHERE total_pages IS NOT NULL GROUP BY ALL
), searches AS (
    SELECT family, title, unnest((SELECT list(place) FROM search_places)) AS place
    FROM (SELECT DISTINCT family, title FROM search_titles)
), requests AS (
    SELECT family, title, place, unnest(generate_series(1, greatest(pages, 1))) AS page_number
    FROM searches LEFT JOIN announced USING (title, place)
)
SELECT *, 'https://jobs.example/' || replace(lower(title), ' ', '-') || '-jobs/in-'
    || replace(lower(place), ' ', '-') || if(page_number = 1, '', '?page=' || page_number)
    AS request_url
FROM requests
