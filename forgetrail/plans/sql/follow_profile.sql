-- uses canon
WITH e AS (
    SELECT event_id, actor AS src, target AS dst, created_at AS start, target_followers, target_repos
    FROM canon WHERE type = 'FollowEvent' AND actor IS NOT NULL AND target IS NOT NULL
),
logins AS (SELECT src AS login FROM e UNION SELECT dst FROM e),
as_src AS (SELECT src AS login, count(DISTINCT dst) AS following, max(start) AS last_following_at FROM e GROUP BY src),
as_dst AS (SELECT dst AS login, count(DISTINCT src) AS followers, max(start) AS last_followed_at FROM e GROUP BY dst),
rf AS (SELECT login, v FROM (SELECT dst AS login, target_followers AS v,
        row_number() OVER (PARTITION BY dst ORDER BY start DESC NULLS LAST, event_id DESC) AS rn
        FROM e WHERE target_followers IS NOT NULL) WHERE rn = 1),
rr AS (SELECT login, v FROM (SELECT dst AS login, target_repos AS v,
        row_number() OVER (PARTITION BY dst ORDER BY start DESC NULLS LAST, event_id DESC) AS rn
        FROM e WHERE target_repos IS NOT NULL) WHERE rn = 1)
SELECT l.login, coalesce(s.following, 0) AS following, coalesce(d.followers, 0) AS followers,
    s.last_following_at, d.last_followed_at, coalesce(rf.v, 0) AS reported_followers, coalesce(rr.v, 0) AS reported_repos
FROM logins l LEFT JOIN as_src s USING (login) LEFT JOIN as_dst d USING (login)
LEFT JOIN rf USING (login) LEFT JOIN rr USING (login)
