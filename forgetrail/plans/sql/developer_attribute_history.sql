-- uses canon
WITH ev AS (
    SELECT *, CAST(datesub('month', TIMESTAMPTZ '2011-02-12 00:00:00+00', created_at) AS INTEGER) AS k
    FROM canon WHERE created_at >= TIMESTAMPTZ '2011-02-12 00:00:00+00'
),
pairs AS (
    SELECT actor AS src, target AS dst, min(k) AS k FROM ev
    WHERE type = 'FollowEvent' AND actor IS NOT NULL AND target IS NOT NULL GROUP BY 1, 2
),
inc AS (
    SELECT src AS login, k, 1 AS following, 0 AS followers, 0 AS commits, 0 AS pushes, 0 AS comments, 0 AS foreign_contributions, 0 AS collaborators FROM pairs
    UNION ALL SELECT dst, k, 0, 1, 0, 0, 0, 0, 0 FROM pairs
    UNION ALL SELECT actor, k, 0, 0, coalesce(push_size, 0), 1, 0, 0, 0 FROM ev
        WHERE type = 'PushEvent' AND actor IS NOT NULL AND repository IS NOT NULL
    UNION ALL SELECT actor, k, 0, 0, 0, 0, 1, 0, 0 FROM ev
        WHERE type IN ('CommitCommentEvent', 'IssueCommentEvent', 'PullRequestReviewCommentEvent') AND actor IS NOT NULL AND repository IS NOT NULL
    UNION ALL SELECT actor, min(k), 0, 0, 0, 0, 0, 1, 0 FROM ev
        WHERE type IN ('PushEvent', 'IssuesEvent', 'PullRequestEvent', 'GollumEvent') AND actor IS NOT NULL AND repository IS NOT NULL
            AND actor <> split_part(repository, '/', 1)
        GROUP BY actor, repository
    UNION ALL SELECT split_part(repository, '/', 1), min(k), 0, 0, 0, 0, 0, 0, 1 FROM ev
        WHERE type = 'MemberEvent' AND repository IS NOT NULL AND member IS NOT NULL GROUP BY split_part(repository, '/', 1), member
),
firsts AS (SELECT login, min(k) AS first FROM inc GROUP BY login),
spine AS (SELECT login, unnest(range(first, (SELECT max(k) FROM ev) + 1)) AS k FROM firsts)
SELECT s.login, CAST(s.k AS INTEGER) AS window_index,
    TIMESTAMPTZ '2011-02-12 00:00:00+00' + to_months(CAST(s.k + 1 AS INTEGER)) AS window_end,
    coalesce(sum(i.following), 0) AS following, coalesce(sum(i.followers), 0) AS followers,
    coalesce(sum(i.commits), 0) AS commits, coalesce(sum(i.pushes), 0) AS pushes, coalesce(sum(i.comments), 0) AS comments,
    coalesce(sum(i.foreign_contributions), 0) AS foreign_contributions, coalesce(sum(i.collaborators), 0) AS collaborators
FROM spine s LEFT JOIN inc i ON i.login = s.login AND i.k <= s.k
GROUP BY s.login, s.k
