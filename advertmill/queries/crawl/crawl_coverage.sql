-- uses: flatten_page_metadata
WITH requests AS (
    SELECT DISTINCT seq, search_keywords, search_location, fetched_at::DATE AS search_date
    FROM responses WHERE kind = 'search_api'
), searches AS (
    SELECT r.search_keywords, r.search_location, r.search_date,
        count(*) AS requests, count(*) - count(m.seq) AS failed,
        max(total_pages) AS expected_pages, list(DISTINCT page_number) AS numbers
    FROM requests r LEFT JOIN flatten_page_metadata m ON r.seq = m.seq
    GROUP BY ALL
)
SELECT * EXCLUDE (numbers),
    len(list_filter(numbers, lambda n: n >= 1 AND n <= expected_pages)) AS landed_pages,
    expected_pages - landed_pages AS missing_pages
FROM searches
