-- uses canon
WITH h AS (
    SELECT actor, CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n
    FROM canon WHERE type = 'PushEvent' AND actor IS NOT NULL AND created_at IS NOT NULL GROUP BY actor, 2
)
SELECT actor, arg_min(hour, (-n, hour)) AS hour, sum(n) AS pushes FROM h GROUP BY actor
