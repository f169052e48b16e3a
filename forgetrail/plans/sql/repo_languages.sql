WITH s AS (
    SELECT DISTINCT p.id, nullif(regexp_extract(p.url, '([^/]+/[^/]+)/*$', 1), '') AS full_name
    FROM repo_sample s JOIN projects p ON s.repo_id = p.id
),
r AS (
    SELECT key, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body FROM api_responses WHERE kind = 'redirect' GROUP BY key
),
cur AS (
    SELECT id, full_name, coalesce(nullif(regexp_extract(r.body, '([^/]+/[^/]+)/*$', 1), ''), full_name) AS current_name
    FROM s JOIN r ON r.key = s.full_name WHERE r.status = 200
),
l AS (
    SELECT key, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body FROM api_responses WHERE kind = 'languages' GROUP BY key
),
kv AS (
    SELECT cur.id, cur.full_name, cur.current_name, unnest(map_entries(TRY_CAST(TRY_CAST(l.body AS JSON) AS MAP(VARCHAR, BIGINT)))) AS e
    FROM cur JOIN l ON l.key = cur.current_name WHERE l.status = 200
)
SELECT id, e.key AS language, e.value AS bytes, CAST(current_name <> full_name AS INTEGER) AS redirected,
    'https://api.codehub.example/repos/' || current_name AS url, current_name AS full_name
FROM kv
