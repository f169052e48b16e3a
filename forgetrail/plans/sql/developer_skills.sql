-- uses canon
WITH pushes AS (
    SELECT event_id, actor,
        'https://api.codehub.example/repos/' || regexp_extract(url, '^https://codehub\.example/([^/]+/[^/]+/compare/[^/]+)$', 1) AS key
    FROM canon WHERE type = 'PushEvent' AND actor IS NOT NULL AND regexp_matches(url, '^https://codehub\.example/[^/]+/[^/]+/compare/[^/]+$')
),
latest AS (
    SELECT key, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body FROM api_responses WHERE kind = 'compare' GROUP BY key
),
files AS (
    SELECT DISTINCT p.event_id, p.actor, unnest(json_extract_string(l.body, '$.files[*].filename')) AS filename
    FROM pushes p JOIN latest l USING (key) WHERE l.status = 200
)
SELECT actor, regexp_extract(filename, '(?:^|/)\.*[^./][^/]*\.([^./]+)$', 1) AS extension, count(*) AS files
FROM files WHERE filename IS NOT NULL GROUP BY 1, 2
