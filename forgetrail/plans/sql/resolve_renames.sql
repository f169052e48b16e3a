WITH s AS (
    SELECT DISTINCT p.id, nullif(regexp_extract(p.url, '([^/]+/[^/]+)/*$', 1), '') AS full_name
    FROM repo_sample s JOIN projects p ON s.repo_id = p.id
),
r AS (
    SELECT key, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body FROM api_responses WHERE kind = 'redirect' GROUP BY key
)
SELECT id, full_name,
    CASE WHEN r.status = 200 THEN coalesce(nullif(regexp_extract(r.body, '([^/]+/[^/]+)/*$', 1), ''), full_name) ELSE full_name END AS current_name,
    coalesce(r.status = 200 AND coalesce(nullif(regexp_extract(r.body, '([^/]+/[^/]+)/*$', 1), ''), full_name) <> full_name, false) AS is_redirected
FROM s LEFT JOIN r ON r.key = s.full_name
