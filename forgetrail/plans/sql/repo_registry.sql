-- uses canon
SELECT repository, split_part(repository, '/', 1) AS owner, split_part(repository, '/', 2) AS name,
    max(CASE WHEN type = 'CreateEvent' AND object = 'repository' THEN created_at END) AS created_at
FROM canon
WHERE type IN ('CreateEvent', 'PushEvent', 'PullRequestEvent') AND repository IS NOT NULL
GROUP BY repository
