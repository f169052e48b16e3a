SELECT DISTINCT p.id, p.url, (SELECT count(DISTINCT repo_id) FROM repo_sample) AS sampled_ids
FROM repo_sample s JOIN projects p ON s.repo_id = p.id
