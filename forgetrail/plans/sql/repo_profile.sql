-- uses canon
WITH snap AS (
    SELECT repository, snapshot FROM (
        SELECT repository, snapshot, row_number() OVER (PARTITION BY repository ORDER BY created_at DESC NULLS LAST, event_id DESC) AS rn
        FROM canon WHERE repository IS NOT NULL AND snapshot IS NOT NULL
    ) WHERE rn = 1
),
lab AS (
    SELECT repository_owner || '/' || repository_name AS repository, count(DISTINCT l) AS labels
    FROM (SELECT repository_owner, repository_name, unnest(labels) AS l FROM issue_labels)
    WHERE l IS NOT NULL AND repository_owner IS NOT NULL AND repository_name IS NOT NULL GROUP BY 1
),
c AS (
    SELECT repository,
        CAST(sum(CASE WHEN type = 'PushEvent' THEN coalesce(push_size, 0) ELSE 0 END) AS BIGINT) AS commits,
        count(DISTINCT CASE WHEN type IN ('PushEvent', 'PullRequestEvent') THEN actor END) AS contributors,
        count(DISTINCT CASE WHEN type = 'WatchEvent' THEN actor END) AS stargazers,
        count(DISTINCT CASE WHEN type = 'IssuesEvent' THEN issue END) AS issues,
        count(*) FILTER (WHERE type = 'PullRequestEvent') AS pulls
    FROM canon WHERE repository IS NOT NULL GROUP BY repository
)
SELECT c.repository, snap.snapshot.id AS repo_id, snap.snapshot.language AS language, snap.snapshot.description AS description,
    snap.snapshot.stargazers AS snapshot_stargazers, snap.snapshot.forks AS snapshot_forks,
    commits, contributors, stargazers, coalesce(lab.labels, 0) AS labels, issues, pulls
FROM c LEFT JOIN snap USING (repository) LEFT JOIN lab USING (repository)
