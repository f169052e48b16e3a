-- uses canon
WITH skills AS (
    SELECT DISTINCT key, regexp_extract(filename, '(?:^|/)\.*[^./][^/]*\.([^./]+)$', 1) AS skill
    FROM (
        SELECT key, unnest(json_extract_string(body, '$.files[*].filename')) AS filename
        FROM api_responses WHERE kind = 'compare' AND status = 200 AND json_valid(body)
    ) WHERE filename IS NOT NULL
),
per AS (
    SELECT actor, repository, skill, CAST(sum(coalesce(push_size, 0)) AS BIGINT) AS repo_commits
    FROM canon JOIN skills ON key = 'https://api.codehub.example/repos/' || regexp_extract(url, '^https://codehub\.example/([^/]+/[^/]+/compare/[^/]+)$', 1)
    WHERE type = 'PushEvent' AND actor IS NOT NULL AND repository IS NOT NULL GROUP BY ALL
)
SELECT actor, repository, skill, repo_commits, CAST(sum(repo_commits) OVER who AS BIGINT) AS total_commits,
    CASE WHEN sum(repo_commits) OVER who <> 0 THEN repo_commits / sum(repo_commits) OVER who END AS share
FROM per WINDOW who AS (PARTITION BY actor, skill)
