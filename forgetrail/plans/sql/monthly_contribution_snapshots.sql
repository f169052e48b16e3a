-- uses canon
WITH fc AS (
    SELECT repository, actor, min(created_at) AS f FROM canon
    WHERE type IN ('PushEvent', 'PullRequestEvent') AND repository IS NOT NULL AND actor IS NOT NULL AND created_at IS NOT NULL
    GROUP BY repository, actor
),
e AS (
    SELECT *, CAST(datesub('month', TIMESTAMPTZ '2011-02-12 00:00:00+00', f) AS INTEGER) AS k
    FROM fc WHERE f >= TIMESTAMPTZ '2011-02-12 00:00:00+00'
),
w AS (SELECT unnest(range(0, (SELECT max(k) FROM e) + 1)) AS k)
SELECT CAST(w.k AS INTEGER) AS window_index, TIMESTAMPTZ '2011-02-12 00:00:00+00' + to_months(CAST(w.k + 1 AS INTEGER)) AS window_end,
    (SELECT count(*) FROM e WHERE e.k = w.k) AS new_edges,
    (SELECT count(*) FROM e WHERE e.k <= w.k) AS edges,
    (SELECT count(DISTINCT repository) FROM e WHERE e.k <= w.k) AS repositories,
    (SELECT count(DISTINCT actor) FROM e WHERE e.k <= w.k) AS users
FROM w
