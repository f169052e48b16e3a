-- uses canon
WITH developers AS (
    SELECT DISTINCT repository, actor FROM canon
    WHERE type IN ('PushEvent', 'PullRequestEvent') AND repository IS NOT NULL AND actor IS NOT NULL
),
follows AS (SELECT DISTINCT actor, target FROM canon WHERE type = 'FollowEvent' AND actor IS NOT NULL AND target IS NOT NULL),
followers AS (SELECT target AS actor, count(*) AS n FROM follows GROUP BY target),
following AS (SELECT actor, count(*) AS n FROM follows GROUP BY actor),
commits AS (SELECT actor, sum(coalesce(push_size, 0)) AS n FROM canon WHERE type = 'PushEvent' AND repository IS NOT NULL GROUP BY actor),
foreign_work AS (
    SELECT actor, count(DISTINCT repository) AS n FROM canon
    WHERE type IN ('PushEvent', 'IssuesEvent', 'PullRequestEvent', 'GollumEvent') AND actor <> repository_owner GROUP BY actor
),
stars AS (
    SELECT repository, arg_max(snapshot.stargazers, (coalesce(created_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), event_id)) AS stargazers_count
    FROM canon WHERE repository IS NOT NULL AND snapshot IS NOT NULL GROUP BY repository
)
SELECT 'https://codehub.example/' || d.repository AS repository_url, any_value(s.stargazers_count) AS stargazers_count, count(*) AS developers,
    avg(coalesce(a.n, 0)) AS average_followers, avg(coalesce(b.n, 0)) AS average_following,
    avg(coalesce(c.n, 0)) AS average_commits, avg(coalesce(f.n, 0)) AS average_foreign_contributions
FROM developers d LEFT JOIN stars s USING (repository) LEFT JOIN followers a USING (actor) LEFT JOIN following b USING (actor)
    LEFT JOIN commits c USING (actor) LEFT JOIN foreign_work f USING (actor)
GROUP BY d.repository
