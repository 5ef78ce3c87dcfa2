-- uses: flatten_related_searches
WITH RECURSIVE links AS (
    SELECT DISTINCT lower(searched) AS a, lower(keywords) AS b FROM flatten_related_searches
    WHERE searched IS NOT NULL AND keywords IS NOT NULL
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reachable(term, other) AS (
    SELECT a, a FROM both_ways
    UNION
    SELECT term, b FROM reachable JOIN both_ways ON other = a
)
SELECT term, min(other) AS group_term, count(DISTINCT other) AS group_size
FROM reachable GROUP BY term
