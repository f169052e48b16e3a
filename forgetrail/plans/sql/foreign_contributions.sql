-- uses canon
SELECT actor AS login, count(DISTINCT repository) AS repositories
FROM canon WHERE type IN ('PushEvent', 'IssuesEvent', 'PullRequestEvent', 'GollumEvent')
    AND actor IS NOT NULL AND repository IS NOT NULL AND actor <> split_part(repository, '/', 1)
GROUP BY 1
