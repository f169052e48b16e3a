-- uses canon
SELECT type, CAST(NULL AS VARCHAR) AS actor, count(*) AS events FROM canon GROUP BY type
