-- uses canon
WITH pairs AS (
    SELECT DISTINCT repository, actor FROM canon
    WHERE type IN ('PushEvent', 'IssuesEvent', 'PullRequestEvent', 'GollumEvent') AND repository IS NOT NULL AND actor IS NOT NULL
)
SELECT split_part(repository, '/', 1) AS owner, count(*) AS contributors_sum, count(DISTINCT actor) AS contributors_distinct
FROM pairs GROUP BY 1
