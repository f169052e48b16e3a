-- uses canon
WITH ev AS (
    SELECT *, split_part(url, '#', 1) AS issue_url, coalesce(type = 'IssuesEvent' AND action = 'opened', false) AS opens FROM canon
    WHERE type IN ('IssuesEvent', 'IssueCommentEvent') AND url IS NOT NULL AND actor IS NOT NULL AND created_at IS NOT NULL
),
opened AS (SELECT * FROM ev WHERE opens QUALIFY row_number() OVER (PARTITION BY issue_url ORDER BY created_at, event_id) = 1),
answers AS (
    SELECT e.* FROM ev e JOIN opened o USING (issue_url) WHERE NOT e.opens AND e.actor <> o.actor AND e.created_at >= o.created_at
    QUALIFY row_number() OVER (PARTITION BY issue_url ORDER BY e.created_at, e.event_id) = 1
)
SELECT issue_url, o.repository, o.created_at AS opened_at, o.actor AS opened_by, a.created_at AS responded_at, a.actor AS responded_by,
    CASE a.type WHEN 'IssuesEvent' THEN 'change' WHEN 'IssueCommentEvent' THEN 'comment' END AS response,
    (epoch_us(a.created_at) - epoch_us(o.created_at)) / 3.6e9 AS hours
FROM opened o LEFT JOIN answers a USING (issue_url)
