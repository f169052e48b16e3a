SELECT s.repository_url, s.stargazers_count,
    CASE WHEN lower(trim(s.repository_fork)) IN ('true', '1') THEN 1 WHEN lower(trim(s.repository_fork)) IN ('false', '0') THEN 0 END AS fork,
    CASE WHEN lower(trim(s.repository_has_wiki)) IN ('true', '1') THEN 1 WHEN lower(trim(s.repository_has_wiki)) IN ('false', '0') THEN 0 END AS has_wiki,
    CASE WHEN lower(trim(s.repository_has_issues)) IN ('true', '1') THEN 1 WHEN lower(trim(s.repository_has_issues)) IN ('false', '0') THEN 0 END AS has_issues,
    CASE WHEN lower(trim(s.repository_has_downloads)) IN ('true', '1') THEN 1 WHEN lower(trim(s.repository_has_downloads)) IN ('false', '0') THEN 0 END AS has_downloads,
    d.average_work_for_company AS work_for_company, d.average_followers AS followers
FROM project_stars s JOIN dev_averages d USING (repository_url) WHERE s.stargazers_count > 0
