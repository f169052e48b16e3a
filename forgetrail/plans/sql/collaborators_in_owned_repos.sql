-- uses canon
SELECT split_part(repository, '/', 1) AS owner, count(DISTINCT member) AS collaborators
FROM canon WHERE type = 'MemberEvent' AND repository IS NOT NULL AND member IS NOT NULL GROUP BY 1
