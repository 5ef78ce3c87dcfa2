-- uses: snapshot_rows
SELECT job_id, * EXCLUDE (job_id, seq, term_slug, place_slug, snapshot_day), seq,
    count(*) OVER (PARTITION BY job_id) AS snapshots
FROM snapshot_rows
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY term_slug, place_slug, snapshot_day) = 1
