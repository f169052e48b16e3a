-- uses canon
WITH active AS (
    SELECT DISTINCT actor, CAST(datesub('month', TIMESTAMPTZ '2011-02-12 00:00:00+00', created_at) AS INTEGER) AS k
    FROM canon WHERE type IN ('PushEvent', 'PullRequestEvent') AND actor IS NOT NULL AND repository IS NOT NULL
        AND created_at >= TIMESTAMPTZ '2011-02-12 00:00:00+00'
),
cohorts AS (SELECT actor, min(k) AS cohort_index FROM active GROUP BY actor),
sizes AS (SELECT cohort_index, count(*) AS cohort_size FROM cohorts GROUP BY cohort_index),
ages AS (SELECT cohort_index, cohort_size, CAST(unnest(range(0, (SELECT max(k) FROM active) - cohort_index + 1)) AS INTEGER) AS age FROM sizes)
SELECT g.cohort_index, g.age, g.cohort_size, count(a.actor) AS active, count(a.actor) / g.cohort_size AS share
FROM ages g LEFT JOIN (SELECT actor, cohort_index, k - cohort_index AS age FROM active JOIN cohorts USING (actor)) a
    ON a.cohort_index = g.cohort_index AND a.age = g.age
GROUP BY g.cohort_index, g.age, g.cohort_size
