-- uses canon
SELECT actor, repository, min(created_at) AS first_push_at, max(created_at) AS last_push_at,
    (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS seconds
FROM canon WHERE type = 'PushEvent' AND actor IS NOT NULL AND repository IS NOT NULL AND created_at IS NOT NULL
GROUP BY actor, repository
