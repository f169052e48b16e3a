-- uses canon
SELECT event_id, created_at, actor, repository, action, number, pr_commits FROM canon WHERE type = 'PullRequestEvent'
