-- uses canon
WITH people AS (
    SELECT repository, actor, sum(greatest(coalesce(push_size, 0), 0)) AS commits FROM canon
    WHERE type = 'PushEvent' AND actor IS NOT NULL AND repository IS NOT NULL GROUP BY repository, actor
),
ranked AS (
    SELECT *, sum(commits) OVER w - commits AS earlier, row_number() OVER w AS place, sum(commits) OVER (PARTITION BY repository) AS total
    FROM people WHERE commits > 0 WINDOW w AS (PARTITION BY repository ORDER BY commits DESC, actor ROWS UNBOUNDED PRECEDING)
)
SELECT repository, count(*) AS developers, CAST(max(total) AS BIGINT) AS commits, list(actor ORDER BY place) FILTER (WHERE 2 * earlier < total) AS core,
    count(*) FILTER (WHERE 2 * earlier < total) AS core_size, max(commits) / max(total) AS top_share
FROM ranked GROUP BY repository
