SELECT DISTINCT seq, kind, url, status, fetched_at,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM responses
