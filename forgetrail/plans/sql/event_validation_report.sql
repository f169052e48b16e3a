-- uses canon
WITH reg AS (
    SELECT repository, max(CASE WHEN type = 'CreateEvent' AND object = 'repository' THEN created_at END) AS c
    FROM canon WHERE type IN ('CreateEvent', 'PushEvent', 'PullRequestEvent') AND repository IS NOT NULL GROUP BY repository
),
early AS (
    SELECT e.type, count(*) FILTER (WHERE reg.c > e.created_at) AS before_creation
    FROM canon e JOIN reg USING (repository) WHERE e.type IN ('PushEvent', 'PullRequestEvent') GROUP BY e.type
),
stored AS (SELECT type, count(*) AS n FROM archive_events GROUP BY type)
SELECT c.type, count(*) AS events,
    count(*) FILTER (WHERE created_at IS NULL) AS no_time,
    count(*) FILTER (WHERE actor IS NULL OR trim(actor) = '') AS no_actor,
    count(*) FILTER (WHERE repository IS NULL AND c.type <> 'FollowEvent') AS no_repository,
    count(*) FILTER (WHERE len(conflicts) > 0) AS conflicting,
    coalesce(any_value(early.before_creation), 0) AS before_creation,
    any_value(stored.n) - count(*) AS repeated_rows
FROM canon c LEFT JOIN early USING (type) LEFT JOIN stored USING (type)
GROUP BY c.type
