-- Canonical events: one row per event id, every schema generation resolved to one layout.
WITH resolved AS (
    SELECT
        file_name || '#' || lpad(CAST(file_pos AS VARCHAR), 10, '0') AS event_id,
        type,
        coalesce(
            try_strptime(regexp_replace(created_at, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']),
            try_strptime(created_at, '%Y/%m/%d %H:%M:%S %z')
        ) AS created_at,
        [CASE WHEN starts_with(actor, '{') THEN json_extract_string(actor, '$.login') ELSE actor END,
         CASE WHEN starts_with(payload.actor, '{') THEN json_extract_string(payload.actor, '$.login') ELSE payload.actor END,
         actor_attributes.login] AS actor_c,
        [nullif(regexp_extract(repo.url, '([^/]+/[^/]+)/*$', 1), ''),
         nullif(regexp_extract(repository.url, '([^/]+/[^/]+)/*$', 1), ''),
         nullif(regexp_extract(payload.repository.url, '([^/]+/[^/]+)/*$', 1), ''),
         nullif(regexp_extract(head.repo.url, '([^/]+/[^/]+)/*$', 1), ''),
         nullif(regexp_extract(payload.repo, '([^/]+/[^/]+)/*$', 1), ''),
         CASE WHEN type = 'WatchEvent' THEN nullif(regexp_extract(url, '([^/]+/[^/]+)/*$', 1), '') END] AS repo_c,
        [CASE WHEN starts_with(payload.target.login, '{') THEN json_extract_string(payload.target.login, '$.login') ELSE payload.target.login END,
         CASE WHEN starts_with(target.login, '{') THEN json_extract_string(target.login, '$.login') ELSE target.login END] AS target_c,
        payload.action AS action, payload.issue AS issue, payload.number AS number,
        coalesce(payload.object, payload.ref_type) AS object,
        CASE WHEN starts_with(payload.member, '{') THEN json_extract_string(payload.member, '$.login') ELSE payload.member END AS member,
        payload.size AS push_size, payload.head AS head, payload.pull_request.commits AS pr_commits,
        CASE WHEN payload.target IS NOT NULL THEN payload.target.followers ELSE target.followers END AS target_followers,
        CASE WHEN payload.target IS NOT NULL THEN payload.target.repos ELSE target.repos END AS target_repos,
        url, web_start_date, web_opened_author, web_closed_date, web_closed_author, web_fetched,
        repository AS snapshot
    FROM archive_events
),
picked AS (
    SELECT DISTINCT ON (event_id) * FROM resolved ORDER BY event_id
),
canon AS (
    SELECT
        event_id, type, created_at,
        list_filter(actor_c, lambda x: x IS NOT NULL)[1] AS actor,
        list_filter(repo_c, lambda x: x IS NOT NULL)[1] AS repository,
        split_part(list_filter(repo_c, lambda x: x IS NOT NULL)[1], '/', 1) AS repository_owner,
        split_part(list_filter(repo_c, lambda x: x IS NOT NULL)[1], '/', 2) AS repository_name,
        'https://codehub.example/' || list_filter(repo_c, lambda x: x IS NOT NULL)[1] AS repository_url,
        action, issue, number, object, member, push_size, head, pr_commits,
        list_filter(target_c, lambda x: x IS NOT NULL)[1] AS target,
        target_followers, target_repos,
        list_filter([
            CASE WHEN len(list_distinct(list_filter(actor_c, lambda x: x IS NOT NULL))) > 1 THEN 'actor' END,
            CASE WHEN len(list_distinct(list_filter(repo_c, lambda x: x IS NOT NULL))) > 1 THEN 'repository' END,
            CASE WHEN len(list_distinct(list_filter(target_c, lambda x: x IS NOT NULL))) > 1 THEN 'target' END
        ], lambda x: x IS NOT NULL) AS conflicts,
        url, web_start_date, web_opened_author, web_closed_date, web_closed_author, web_fetched, snapshot
    FROM picked
)
