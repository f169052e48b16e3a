-- uses canon
SELECT event_id, created_at, actor, repository, snapshot.id AS repo_id, snapshot.language AS language,
    snapshot.stargazers AS stargazers, snapshot.forks AS forks, snapshot.has_wiki AS has_wiki, snapshot.created_at AS repo_created_at
FROM canon WHERE type = 'GollumEvent'
