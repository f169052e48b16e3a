-- uses canon
WITH e AS (
    SELECT actor AS src, target AS dst, created_at AS start,
        CAST(datesub('month', TIMESTAMPTZ '2011-02-12 00:00:00+00', created_at) AS INTEGER) AS k
    FROM canon WHERE type = 'FollowEvent' AND actor IS NOT NULL AND target IS NOT NULL
        AND created_at >= TIMESTAMPTZ '2011-02-12 00:00:00+00'
),
w AS (SELECT unnest(range(0, (SELECT max(k) FROM e) + 1)) AS k)
SELECT CAST(w.k AS INTEGER) AS window_index, TIMESTAMPTZ '2011-02-12 00:00:00+00' + to_months(CAST(w.k + 1 AS INTEGER)) AS window_end,
    (SELECT count(*) FROM e WHERE e.k = w.k) AS new_follows,
    (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e WHERE e.k <= w.k)) AS edges,
    (SELECT count(*) FROM (SELECT src AS l FROM e WHERE e.k <= w.k UNION SELECT dst FROM e WHERE e.k <= w.k)) AS nodes
FROM w
