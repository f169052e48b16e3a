-- uses canon
SELECT 'u:' || actor AS src, 'r:' || repository AS dst, min(created_at) AS start
FROM canon WHERE type IN ('PushEvent', 'PullRequestEvent') AND repository IS NOT NULL AND actor IS NOT NULL AND created_at IS NOT NULL
GROUP BY actor, repository
