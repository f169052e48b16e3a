-- uses canon
SELECT count(DISTINCT repository) AS repositories, count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
    max(created_at) FILTER (WHERE type = 'PushEvent') AS last_push_at
FROM canon
