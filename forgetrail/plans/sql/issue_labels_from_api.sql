WITH latest AS (
    SELECT key, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body
    FROM api_responses WHERE kind = 'labels' GROUP BY key
),
p AS (
    SELECT TRY_CAST(key AS BIGINT) AS issue, status,
        json_extract(body, '$.has_issues')::BOOLEAN AS has_issues,
        json_extract_string(body, '$.labels[*].name') AS names
    FROM latest
)
SELECT issue, CASE
        WHEN status = 200 AND has_issues AND len(names) > 0 THEN names
        WHEN status = 200 AND has_issues = false THEN [NULL::VARCHAR]
        WHEN status IN (404, 410) THEN [NULL::VARCHAR]
    END AS labels
FROM p WHERE issue IS NOT NULL AND labels IS NOT NULL
