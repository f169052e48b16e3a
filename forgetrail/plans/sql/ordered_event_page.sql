-- uses canon
SELECT rank, event_id, created_at, type, actor, repository FROM (
    SELECT row_number() OVER (ORDER BY created_at NULLS LAST, event_id) AS rank, event_id, created_at, type, actor, repository FROM canon
) WHERE rank BETWEEN 1 AND 100
