-- uses canon
SELECT issue, number, repository, url FROM (
    SELECT issue, number, repository, url, row_number() OVER (PARTITION BY issue ORDER BY created_at NULLS LAST, event_id) AS rn
    FROM canon WHERE type = 'IssuesEvent' AND issue IS NOT NULL
) WHERE rn = 1 AND issue NOT IN (SELECT issue FROM issue_labels WHERE issue IS NOT NULL)
