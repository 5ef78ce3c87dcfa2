WITH exported AS (
    SELECT 'parquet' AS file_format, * FROM raw_adverts
    UNION ALL BY NAME
    SELECT unnest(['csv', 'csv_semicolon']) AS file_format, seq, job_id, search_date,
        coalesce(COLUMNS(* EXCLUDE (seq, job_id, search_date)), '')
    FROM raw_adverts
)
SELECT file_format, seq, job_id, * EXCLUDE (file_format, seq, job_id) FROM exported
