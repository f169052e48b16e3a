WITH s AS (
    SELECT DISTINCT p.id, nullif(regexp_extract(p.url, '([^/]+/[^/]+)/*$', 1), '') AS full_name
    FROM repo_sample s JOIN projects p ON s.repo_id = p.id
),
r AS (
    SELECT key, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body FROM api_responses WHERE kind = 'redirect' GROUP BY key
),
l AS (SELECT key, arg_max(status, fetched_at) AS status FROM api_responses WHERE kind = 'languages' GROUP BY key),
j AS (
    SELECT s.id, r.status AS rs,
        CASE WHEN r.status = 200 THEN coalesce(nullif(regexp_extract(r.body, '([^/]+/[^/]+)/*$', 1), ''), s.full_name) ELSE s.full_name END AS current_name
    FROM s LEFT JOIN r ON r.key = s.full_name
)
SELECT id, CASE WHEN rs IS NULL OR rs NOT IN (200, 404) THEN 'redirect'
                WHEN rs = 200 AND (l.status IS NULL OR l.status <> 200) THEN 'languages' END AS stage
FROM j LEFT JOIN l ON l.key = j.current_name
WHERE stage IS NOT NULL
