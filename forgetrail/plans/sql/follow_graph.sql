-- uses canon
SELECT event_id, actor AS src, target AS dst, created_at AS start FROM canon WHERE type = 'FollowEvent' AND actor IS NOT NULL AND target IS NOT NULL
