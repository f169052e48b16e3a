-- uses canon
SELECT repository, count(*) AS pushes, CAST(sum(coalesce(push_size, 0)) AS BIGINT) AS commits
FROM canon WHERE type = 'PushEvent' AND repository IS NOT NULL GROUP BY repository
