-- uses canon
WITH tracked AS (
    SELECT DISTINCT nullif(regexp_extract(regexp_replace(trim(repository_url), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''), '([^/]+/[^/]+)/*$', 1), '') AS k
    FROM tracked_repos
)
SELECT event_id, repository_owner, repository_url, repository_name, actor AS push_author, created_at AS pushed_at,
    url AS push_url, push_size AS commits_size, head AS head_sha1
FROM canon WHERE type = 'PushEvent' AND repository IN (SELECT k FROM tracked WHERE k IS NOT NULL)
