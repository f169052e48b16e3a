SELECT repository.url AS repo_key, repository.owner AS repo_owner, repository.name AS repo_name,
    repository.stargazers AS stargazers_count,
    coalesce(
        try_strptime(regexp_replace(created_at, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']),
        try_strptime(created_at, '%Y/%m/%d %H:%M:%S %z')
    ) AS entry_date
FROM archive_events
WHERE type IN ('PushEvent', 'IssuesEvent', 'WatchEvent') AND repository.url IS NOT NULL AND repository.owner IS NOT NULL
    AND repository.name IS NOT NULL AND repository.stargazers IS NOT NULL AND entry_date IS NOT NULL
