-- uses canon
SELECT member AS login, count(DISTINCT repository) AS repositories
FROM canon WHERE type = 'MemberEvent' AND repository IS NOT NULL AND member IS NOT NULL AND member <> split_part(repository, '/', 1)
GROUP BY 1
