-- uses canon
WITH closer AS (
    SELECT issue, web_closed_author AS login FROM (
        SELECT issue, web_closed_author, row_number() OVER (PARTITION BY issue ORDER BY created_at NULLS LAST, event_id) AS rn
        FROM canon WHERE type = 'IssuesEvent' AND issue IS NOT NULL AND web_closed_author IS NOT NULL
    ) WHERE rn = 1
),
bugs AS (SELECT DISTINCT issue FROM issue_labels WHERE list_has_any(labels, ['bug', 'defect']))
SELECT login, count(*) AS closed_bugs FROM closer JOIN bugs USING (issue) GROUP BY login
