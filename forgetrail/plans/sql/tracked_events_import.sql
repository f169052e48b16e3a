-- uses canon
WITH tracked AS (
    SELECT DISTINCT nullif(regexp_extract(regexp_replace(trim(repository_url), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''), '([^/]+/[^/]+)/*$', 1), '') AS k
    FROM tracked_repos
)
SELECT event_id, CASE type WHEN 'IssuesEvent' THEN 'issues' WHEN 'PushEvent' THEN 'pushes' ELSE 'stargazing' END AS collection,
    type, created_at, actor, repository
FROM canon WHERE type IN ('IssuesEvent', 'PushEvent', 'WatchEvent') AND repository IN (SELECT k FROM tracked WHERE k IS NOT NULL)
