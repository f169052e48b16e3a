-- uses canon
WITH lang AS (
    SELECT repository, snapshot.language AS language FROM (
        SELECT repository, snapshot, row_number() OVER (PARTITION BY repository ORDER BY created_at DESC NULLS LAST, event_id DESC) AS rn
        FROM canon WHERE repository IS NOT NULL AND snapshot IS NOT NULL
    ) WHERE rn = 1
),
per AS (
    SELECT c.actor, l.language, CAST(sum(coalesce(c.push_size, 0)) AS BIGINT) AS repo_commits
    FROM canon c LEFT JOIN lang l USING (repository)
    WHERE c.type = 'PushEvent' AND c.actor IS NOT NULL AND c.repository IS NOT NULL
    GROUP BY c.actor, l.language
)
SELECT actor, language, repo_commits, CAST(sum(repo_commits) OVER (PARTITION BY actor) AS BIGINT) AS total_commits,
    CASE WHEN sum(repo_commits) OVER (PARTITION BY actor) <> 0 THEN repo_commits / sum(repo_commits) OVER (PARTITION BY actor) END AS share
FROM per
