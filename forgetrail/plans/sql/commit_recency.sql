-- uses canon
WITH p AS (
    SELECT actor, min(created_at) AS first_push_at, max(created_at) AS last_push_at
    FROM canon WHERE type = 'PushEvent' AND actor IS NOT NULL AND created_at IS NOT NULL GROUP BY actor
),
d AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2014-04-01 00:00:00+00') - epoch_us(first_push_at) AS u1,
        epoch_us(TIMESTAMPTZ '2014-04-01 00:00:00+00') - epoch_us(last_push_at) AS u2 FROM p
)
SELECT actor, first_push_at, last_push_at,
    sign(u1) * ((abs(u1) * 100 + 43200000000) // 86400000000) / 100.0 AS days_since_first,
    sign(u2) * ((abs(u2) * 100 + 43200000000) // 86400000000) / 100.0 AS days_since_last
FROM d
