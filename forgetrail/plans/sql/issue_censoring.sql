-- uses canon
WITH tracked AS (
    SELECT DISTINCT nullif(regexp_extract(regexp_replace(trim(repository_url), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''), '([^/]+/[^/]+)/*$', 1), '') AS k
    FROM tracked_repos
),
ev AS (
    SELECT c.*, t.k IS NOT NULL AS is_tracked
    FROM canon c LEFT JOIN tracked t ON c.repository = t.k
    WHERE c.type = 'IssuesEvent' AND c.issue IS NOT NULL AND c.created_at IS NOT NULL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY issue ORDER BY created_at, event_id) AS rn_first,
        row_number() OVER (PARTITION BY issue ORDER BY created_at DESC, event_id DESC) AS rn_last,
        count(*) OVER (PARTITION BY issue) AS n
    FROM ev
),
claims AS (
    SELECT issue, repository FROM (
        SELECT issue, repository, row_number() OVER (PARTITION BY issue ORDER BY created_at, event_id) AS rn FROM ev WHERE is_tracked
    ) WHERE rn = 1
),
core AS (
    SELECT c.repository, f.issue, l.action AS la, f.web_start_date, f.web_opened_author, f.web_closed_date, f.web_closed_author,
        CASE WHEN f.action = 'opened' THEN f.created_at END AS opened_at0,
        CASE WHEN l.action = 'closed' THEN l.created_at END AS closed_at0
    FROM (SELECT * FROM ranked WHERE rn_first = 1) f
    JOIN (SELECT * FROM ranked WHERE rn_last = 1) l USING (issue)
    JOIN claims c USING (issue)
    WHERE f.action IN ('opened', 'closed', 'reopened') AND (f.n = 1 OR l.action IN ('closed', 'reopened'))
),
filled AS (
    SELECT repository, issue,
        CASE WHEN closed_at0 IS NULL AND web_closed_date IS NOT NULL THEN 'closed' ELSE la END AS status,
        web_opened_author AS opened_by, web_closed_author AS closed_by,
        coalesce(opened_at0, web_start_date) AS opened_at, coalesce(closed_at0, web_closed_date) AS closed_at
    FROM core
),
d AS (SELECT *, epoch_us(closed_at) - epoch_us(opened_at) AS us FROM filled),
enriched AS (
SELECT split_part(repository, '/', 1) AS repository_owner, 'https://codehub.example/' || repository AS repository_url,
    split_part(repository, '/', 2) AS repository_name, issue, status, opened_by, closed_by, opened_at, closed_at,
    sign(us) * ((abs(us) * 100 + 30000000) // 60000000) / 100.0 AS diff_in_minutes,
    sign(us) * ((abs(us) * 100 + 1800000000) // 3600000000) / 100.0 AS diff_in_hours,
    sign(us) * ((abs(us) * 100 + 43200000000) // 86400000000) / 100.0 AS diff_in_days
FROM d

),
cens AS (
    SELECT issue, repository_owner || '/' || repository_name AS repository, opened_at, closed_at,
        opened_at IS NOT NULL AS opened_known, closed_at IS NOT NULL AS observed,
        coalesce(closed_at, TIMESTAMPTZ '2014-01-01 00:00:00+00') AS end_at,
        CASE WHEN opened_at IS NOT NULL THEN (epoch_us(coalesce(closed_at, TIMESTAMPTZ '2014-01-01 00:00:00+00')) - epoch_us(opened_at)) / 86400000000.0 END AS days_open
    FROM enriched
)
SELECT issue, opened_known, observed, end_at, days_open FROM cens
