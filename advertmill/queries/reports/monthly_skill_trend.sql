-- uses: advert_labels, process_full
WITH asked AS (
    SELECT date_trunc('month', job_posted_time) AS month, skill, unnest((
        SELECT list(DISTINCT label) FROM advert_labels
        WHERE dictionary = 'Skill' AND job_posted_time IS NOT NULL)) AS label
    FROM process_full WHERE job_posted_time IS NOT NULL
), shares AS (
    SELECT month, label, count(*) FILTER (list_contains(string_split(skill, ':'), label)) AS adverts,
        100 * adverts / count(*) AS share_pct
    FROM asked GROUP BY month, label
)
SELECT strftime(this.month, '%Y-%m') AS posted_month, this.label, this.adverts, this.share_pct,
    earlier.share_pct AS previous_share_pct
FROM shares this
LEFT JOIN shares earlier
    ON earlier.label = this.label AND earlier.month = this.month - INTERVAL 1 MONTH
