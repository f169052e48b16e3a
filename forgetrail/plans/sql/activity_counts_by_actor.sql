-- uses canon
SELECT type, actor, count(*) AS events FROM canon GROUP BY type, actor
